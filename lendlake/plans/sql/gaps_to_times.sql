WITH gaps AS (
    SELECT src_pos,
           CASE WHEN isfinite(gap_hours) AND gap_hours > 0 THEN round(gap_hours * 3600000000)::BIGINT ELSE 0 END AS gap
    FROM raw_users
)
SELECT src_pos, TIMESTAMP '2015-01-01' + to_microseconds((sum(gap) OVER (ORDER BY src_pos))::BIGINT) AS arrived_at
FROM gaps
