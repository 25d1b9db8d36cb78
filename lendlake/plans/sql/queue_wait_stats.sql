SELECT avg(waited) AS average, min(waited) AS minimum, max(waited) AS maximum
FROM (SELECT epoch_us(queue_end) - epoch_us(queue_start) AS waited FROM queues)
