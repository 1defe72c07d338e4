WITH winners AS (
    SELECT * FROM customer_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_id ORDER BY row_no DESC) = 1
),
starts AS (
    SELECT *, row_number() OVER by_run AS place, count(*) OVER (PARTITION BY id) AS runs
    FROM winners
    WINDOW by_run AS (PARTITION BY id ORDER BY run_id)
    QUALIFY place = 1 OR name IS DISTINCT FROM lag(name) OVER by_run OR city IS DISTINCT FROM lag(city) OVER by_run
)
SELECT id, row_number() OVER in_order AS version_no, name, city, run_id AS from_run,
       lead(run_id) OVER in_order AS to_run, coalesce(lead(place) OVER in_order, runs + 1) - place AS run_count
FROM starts
WINDOW in_order AS (PARTITION BY id ORDER BY place)
