SELECT avg(kept) AS average_duration, min(kept) AS minimum_duration, max(kept) AS maximum_duration
FROM (SELECT date_diff('day', loan_start::DATE, loan_end::DATE)::INT AS kept FROM loans)
