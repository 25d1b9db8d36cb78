SELECT count(queue_id) AS count FROM queues
