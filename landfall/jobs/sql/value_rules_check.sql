WITH judged AS (
    SELECT id,
           (id >= 1) IS TRUE AS id_positive,
           (customer_id >= 1) IS TRUE AS customer_id_positive,
           (inventory_id >= 1) IS TRUE AS inventory_id_positive,
           (quantity BETWEEN 1 AND 5) IS TRUE AS quantity_1_to_5,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END
               IS NOT NULL AS date_iso,
           id_positive AND customer_id_positive AND inventory_id_positive AND quantity_1_to_5 AND date_iso
               AS all_rules
    FROM purchases
),
verdicts AS (UNPIVOT judged ON COLUMNS(* EXCLUDE (id)) INTO NAME rule_name VALUE passed),
rules(rule_name) AS (
    VALUES ('id_positive'), ('customer_id_positive'), ('inventory_id_positive'), ('quantity_1_to_5'),
           ('date_iso'), ('all_rules')
)
SELECT rule_name, count(passed) AS checked_rows, count(*) FILTER (NOT passed) AS failed_rows,
       failed_rows / nullif(checked_rows, 0) AS failed_share, min(id) FILTER (NOT passed) AS first_failed_id
FROM rules LEFT JOIN verdicts USING (rule_name)
GROUP BY rule_name
