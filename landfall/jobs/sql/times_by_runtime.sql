-- The run times, in seconds, whose quantiles approx_run_times estimates.
WITH timed AS (
    SELECT runtime, (epoch_us(finished_at) - 1000 * try(('0x' || left(run_id, 12))::BIGINT)) / 1e6 AS seconds
    FROM load_runs
    WHERE exit_code = 0 AND regexp_full_match(run_id, '0[0-9a-f]{31}')
)
SELECT runtime, list(seconds) AS times FROM timed WHERE seconds >= 0 GROUP BY runtime
