WITH used AS (SELECT * FROM queues WHERE queue_end IS NULL OR queue_end >= queue_start),
placed AS (
    SELECT h.queue_id, (epoch_us(h.queue_end) - epoch_us(h.queue_start)) / 3600000000 AS waited,
           count(o.queue_id) AS ahead
    FROM used h
    LEFT JOIN used o
      ON o.book_id = h.book_id AND o.queue_start < h.queue_start AND coalesce(o.queue_end, 'infinity') > h.queue_start
    GROUP BY 1, 2
)
SELECT ahead, count(*) AS n_holds, count(waited) AS n_closed, avg(waited) AS avg_wait_hours,
       median(waited) AS median_wait_hours
FROM placed GROUP BY ahead
