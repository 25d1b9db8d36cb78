WITH spans(source, row_id, began, ended) AS (
    SELECT 'loan', loan_id, loan_start, loan_end FROM loans
    UNION ALL SELECT 'hold', queue_id, queue_start, queue_end FROM queues
)
SELECT source, row_id, epoch_us(ended) - epoch_us(began) AS elapsed_us,
       date_diff('day', began::DATE, ended::DATE)::INT AS calendar_days
FROM spans
