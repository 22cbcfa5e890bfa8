"""DuckDB SQL reference queries for validating and applying the change feed. Tests compare the Spark jobs with these."""

from salescube.plans.sql import STAR, TOTALS, build_cube_sql

# The star schema CTEs, followed by CTEs for the validated feed and the sales after it is merged.
FEED_CTES = STAR + r""",
trimmed AS (
    SELECT DISTINCT * REPLACE (
        trim(dml, ' ') AS dml, trim(sold_at, ' ') AS sold_at,
        trim(quantity, ' ') AS quantity, trim(unit_price, ' ') AS unit_price
    )
    FROM sale_feed
),
typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(dml, '[A-Za-z]+'), upper(dml), '') AS dml,
        CASE WHEN regexp_full_match(sold_at, '\d\d?/\d\d?/\d{4}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                  AND sold_at NOT LIKE '%/0000%'
             THEN try_strptime(sold_at, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y']) END AS sold_at,
        if(regexp_full_match(quantity, '-?\d+'), try_cast(quantity AS BIGINT), NULL) AS quantity,
        if(regexp_full_match(unit_price, '-?\d+(\.\d+)?'), try_cast(unit_price AS DECIMAL(30, 4)), NULL) AS unit_price
    )
    FROM trimmed
),
judged AS (
    SELECT *, CASE WHEN dml NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'dml'
                   WHEN sale_id IS NULL THEN 'sale_id'
                   WHEN dml = 'DELETE' THEN NULL
                   WHEN customer_id IS NULL OR product_id IS NULL OR employee_id IS NULL THEN 'ids'
                   WHEN sold_at IS NULL THEN 'sold_at'
                   WHEN quantity IS NULL OR quantity NOT BETWEEN -9999999999 AND 9999999999 THEN 'quantity'
                   WHEN unit_price IS NULL OR abs(unit_price) >= 100000000 THEN 'unit_price' END AS reject_reason
    FROM typed
),
winners AS (FROM judged WHERE reject_reason IS NULL QUALIFY log_id = max(log_id) OVER (PARTITION BY sale_id)),
merged AS (
    FROM sale_records ANTI JOIN winners USING (sale_id)
    UNION ALL
    SELECT sale_id, customer_id, product_id, employee_id, sold_at, quantity, unit_price::DECIMAL(12, 4)
    FROM winners WHERE dml <> 'DELETE'
),
new_sales AS (
    SELECT *, month(sold_at)::INT AS month, year(sold_at)::INT AS year, quantity::DECIMAL(19, 0) * unit_price AS amount
    FROM merged
),
new_counted AS (
    FROM new_sales JOIN products USING (product_id) JOIN employees USING (employee_id)
    LEFT JOIN types USING (product_id)
)
"""

LOAD_SALE_FEED = f"""{FEED_CTES}
SELECT log_id, dml, sale_id, customer_id, product_id, employee_id, sold_at, quantity,
       unit_price::DECIMAL(12, 4) AS unit_price, reject_reason
FROM judged WHERE reject_reason IS NULL AND dml <> 'DELETE'
UNION ALL BY NAME SELECT log_id, dml, sale_id FROM judged WHERE reject_reason IS NULL AND dml = 'DELETE'
UNION ALL BY NAME SELECT log_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

MERGE_SALE_FEED = f"{FEED_CTES} FROM merged"

RESTATE_CHANGED_MONTHS = f"""{FEED_CTES},
differing AS ((FROM sale_records EXCEPT FROM merged) UNION ALL (FROM merged EXCEPT FROM sale_records))
SELECT year, month, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after,
       sum(if(is_new, 0, amount))::DECIMAL(33, 4) AS amount_before,
       sum(if(is_new, amount, 0))::DECIMAL(33, 4) AS amount_after,
       year * 100 + month IN (SELECT year(sold_at) * 100 + month(sold_at) FROM differing) AS rewritten
FROM (SELECT year, month, amount, false AS is_new FROM sales UNION ALL SELECT year, month, amount, true FROM new_sales)
GROUP BY year, month
"""

INCREMENTAL_CUBE_UPDATE = f"{FEED_CTES} {build_cube_sql('new_counted', 'category_id, store_id, month, year')} AND count(*) > 0"

DIFF_WAREHOUSE_LOADS = f"""{FEED_CTES}
SELECT employee_id, year, month,
       CASE WHEN a.quantity IS NULL THEN 'added' WHEN b.quantity IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       a.quantity AS old_quantity, b.quantity AS new_quantity, a.amount AS old_amount, b.amount AS new_amount
FROM (SELECT employee_id, year, month, {TOTALS} FROM counted GROUP BY ALL) a
FULL JOIN (SELECT employee_id, year, month, {TOTALS} FROM new_counted GROUP BY ALL) b USING (employee_id, year, month)
WHERE a.quantity IS DISTINCT FROM b.quantity OR a.amount IS DISTINCT FROM b.amount
"""
