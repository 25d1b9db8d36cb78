WITH members AS (
    SELECT 'hold' AS source, queue_id AS row_id, 'hold ' || queue_id AS family, queue_start AS began, queue_end AS ended
    FROM queues
    UNION ALL
    SELECT 'loan', loan_id, coalesce('hold ' || q.queue_id, 'loan ' || loan_id), loan_start, loan_end
    FROM loans l LEFT JOIN queues q ON q.queue_id = l.queue_id
), families AS (
    SELECT family, max(ended) AS last_end,
           bool_and(coalesce(began <= TIMESTAMP '2015-07-02' AND ended <= TIMESTAMP '2015-07-02', false)) AS moves
    FROM members GROUP BY family
)
SELECT source, row_id, IF(moves, 'archive', 'live') AS store,
       CASE WHEN moves THEN strftime(last_end, '%Y-%m') END AS archive_month
FROM members JOIN families USING (family)
