WITH entries AS (SELECT DISTINCT * FROM load_manifests),
timed AS (
    SELECT run_id, runtime, right(run_id, 1) <= '3' AS held_out,
           (SELECT coalesce(sum(size_bytes), 0) FROM entries WHERE entries.run_id = load_runs.run_id)::BIGINT
               AS total_bytes,
           (epoch_us(finished_at) - 1000 * ('0x' || left(run_id, 12))::BIGINT) / 1e6 AS actual_seconds
    FROM load_runs
    WHERE exit_code = 0 AND runtime IS NOT NULL AND finished_at IS NOT NULL
      AND regexp_full_match(run_id, '0[0-9a-f]{31}')
),
lines AS (
    SELECT runtime, avg(total_bytes) AS mean_bytes, avg(actual_seconds) AS mean_seconds,
           CASE WHEN min(total_bytes) < max(total_bytes)
                THEN regr_slope(actual_seconds, total_bytes) ELSE 0 END
               AS slope
    FROM timed
    WHERE NOT held_out
    GROUP BY runtime
)
SELECT run_id, runtime, total_bytes, actual_seconds,
       mean_seconds + slope * (total_bytes - mean_bytes) AS predicted_seconds
FROM timed LEFT JOIN lines USING (runtime)
WHERE held_out
