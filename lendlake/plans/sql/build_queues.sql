WITH timed_holds AS (
    SELECT * EXCLUDE (queue_start, queue_end),
           CASE WHEN isfinite(queue_start)
                THEN TIMESTAMP '2015-01-01' + to_microseconds(round(queue_start * 3600000000)::BIGINT) END AS began,
           CASE WHEN isfinite(queue_end)
                THEN TIMESTAMP '2015-01-01' + to_microseconds(round(queue_end * 3600000000)::BIGINT) END AS planned_end,
           CASE WHEN planned_end <= TIMESTAMP '2015-11-25' THEN planned_end END AS ended
    FROM (SELECT DISTINCT * FROM raw_holds)
    WHERE began IS NULL OR began <= TIMESTAMP '2015-11-25'
)
SELECT src_pos + 1 AS queue_id, began AS queue_start, ended AS queue_end, user_id + 1 AS user_id, book_id + 1 AS book_id,
       user_id IS NOT NULL AND book_id IS NOT NULL AND began IS NOT NULL AS accepted
FROM timed_holds
