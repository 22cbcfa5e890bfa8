"""Reference DuckDB queries for the cubes, used by the tests to validate the Spark jobs."""

from salescube.plans.sql import STAR, TOTALS, build_cube_sql

KEYS = "type_key, category_key, employee_key, customer_key, store_key, channel_key, month_key, year_key"
NATURAL_KEYS = "type_name, category_id, employee_id, customer_id, store_id, channel_name, month, year"
REPORT_GIDS = "63, 220, 223, 215, 236, 232, 255"

REPORT_CELLS = f"""
SELECT {KEYS}, {TOTALS}, grouping({KEYS})::INT AS gid FROM keyed
GROUP BY GROUPING SETS (
    (type_key, category_key), (employee_key, month_key, year_key), (employee_key), (employee_key, store_key),
    (customer_key, month_key, year_key), (customer_key, channel_key, month_key, year_key), ()
)
HAVING list_count([{KEYS}]) + bit_count(gid) = 8
"""

FULL_CUBE = f"{STAR} SELECT {KEYS}, quantity, amount, gid FROM ({build_cube_sql('keyed', KEYS)})"

PARTIAL_CUBE = f"{STAR} {REPORT_CELLS}"

GRAND_TOTAL = f"{STAR} SELECT {TOTALS} FROM counted"

CUBOID_ON_DEMAND = f"""{STAR}
SELECT type_name, store_id, month, {TOTALS} FROM counted JOIN located USING (store_id)
WHERE type_name IS NOT NULL GROUP BY ALL
"""

SLICE_CUBE_BY_NULLS = f"""{STAR}
SELECT type_name, channel_name, month, {TOTALS} FROM counted WHERE type_name IS NOT NULL GROUP BY ALL
"""

ANSWER_FROM_SUMMARY = f"""{STAR}
SELECT request, type_name, category_id, channel_name, year, quantity, amount FROM (
    SELECT 'type_year' AS request, type_name, year, {TOTALS} FROM counted WHERE type_name IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME SELECT 'category' AS request, category_id, {TOTALS} FROM counted GROUP BY ALL
    UNION ALL BY NAME SELECT 'channel_year' AS request, channel_name, year, {TOTALS} FROM counted GROUP BY ALL
)
"""

ICEBERG_CUBE = f"{STAR} {build_cube_sql('counted', NATURAL_KEYS, f'count(*) AS sale_count, {TOTALS}')} AND count(*) >= 50"

_CLOSED_CELL_PREDICATE = " AND ".join(
    f"(grouping({dim}) = 0 OR count({dim}) < count(*) OR min({dim}) < max({dim}))"
    for dim in NATURAL_KEYS.split(", ")
)
CLOSED_CUBE = (
    f"{STAR} {build_cube_sql('counted', NATURAL_KEYS)} AND {_CLOSED_CELL_PREDICATE}"
)

_DISTINCT_COUNTS = """
count(DISTINCT customer_id) AS customer_count, count(DISTINCT (customer_id, employee_id, sold_at)) AS baskets
"""
DISTINCT_CUSTOMER_CUBE = STAR + build_cube_sql(
    "counted", "category_id, store_id, channel_name, month, year", _DISTINCT_COUNTS
)

PURCHASES_CUBE = f"""{STAR},
bought AS (
    SELECT category_id, supplier_id, month(bought_at)::INT AS month, year(bought_at)::INT AS year, quantity,
           quantity::DECIMAL(19, 0) * unit_cost AS amount
    FROM purchases LEFT JOIN products USING (product_id)
)
{build_cube_sql("bought", "category_id, supplier_id, month, year", f"count(*) AS deliveries, {TOTALS}")}
"""

_LINE_TOTALS = """
count(*) AS line_count,
coalesce(sum(l_quantity) FILTER (NOT isnan(l_quantity)), 0) AS quantity,
coalesce(sum(l_extendedprice) FILTER (NOT isnan(l_extendedprice)), 0) AS amount
"""
CUBE_OTHER_STAR = f"""
WITH order_lines AS (
    SELECT l_returnflag AS return_flag, l_linestatus AS line_status, o_orderpriority AS priority,
           c_mktsegment AS segment, year(o_orderdate)::INT AS order_year, l_quantity, l_extendedprice
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
)
{build_cube_sql("order_lines", "return_flag, line_status, priority, segment, order_year", _LINE_TOTALS)}
"""
