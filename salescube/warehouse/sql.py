"""DuckDB reference queries for the warehouse loads. Tests compare the Spark jobs' output against their results."""

from salescube.cubes.sql import KEYS, REPORT_CELLS
from salescube.plans.sql import STAR, build_cube_sql, filter_sales_before

DIM_CATEGORY = (
    f"{STAR} SELECT category_key, category_id, category_name FROM category_keys"
)

DIM_EMPLOYEE = f"""{STAR}
SELECT *, employee_key = max(employee_key) OVER (PARTITION BY employee_id) AS is_mapped FROM employee_keys
"""

DIM_CUSTOMER = (
    f"{STAR} SELECT customer_key, customer_id, customer_name FROM customer_keys"
)

DIM_STORE = f"{STAR} SELECT store_key, store_id, city_name, state_code FROM store_keys"

SMALL_DIMENSIONS = f"""{STAR}
SELECT 'type' AS dimension_name, type_key::BIGINT AS member_key, type_name AS member_name FROM kinds
UNION ALL VALUES ('channel', 1, 'Loja Física'), ('channel', 2, 'Loja Virtual')
UNION ALL SELECT 'month', month, month_name FROM months
UNION ALL SELECT DISTINCT 'year', year, NULL FROM sales
"""

_DIMENSION_SIZES = """
SELECT 'dim_type' AS table_name, 3::BIGINT AS row_count
UNION ALL VALUES ('dim_channel', 2), ('dim_month', 12)
UNION ALL SELECT 'dim_year', count(DISTINCT year) FROM sales
UNION ALL SELECT 'dim_category', count(*) FROM categories
UNION ALL SELECT 'dim_customer', count(*) FROM customers
UNION ALL SELECT 'dim_employee', count(*) FROM employee_keys
UNION ALL SELECT 'dim_store', count(*) FROM located
"""

REFRESH_WAREHOUSE = f"""{STAR}
SELECT 'sales_cube' AS table_name, gids.gid::INT AS gid, count(cells.gid) AS row_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM range(256) gids(gid) LEFT JOIN ({build_cube_sql("keyed", KEYS)}) cells ON cells.gid = gids.gid GROUP BY gids.gid
UNION ALL BY NAME ({_DIMENSION_SIZES})
"""

# Expected row counts and totals for the nine tables after loading the report grouping sets.
TABLE_SIZES = f"""{STAR}
SELECT 'sales_cube' AS table_name, count(*) AS row_count, sum(bit_count(gid))::BIGINT AS null_keys,
       max(quantity) FILTER (gid = 255) AS quantity, max(amount) FILTER (gid = 255) AS amount
FROM ({REPORT_CELLS})
UNION ALL BY NAME ({_DIMENSION_SIZES})
"""

EXPORT_TO_DATABASE = TABLE_SIZES

RESUME_REFRESH = f"""
SELECT table_name, table_name <> 'sales_cube' AS reused, row_count, quantity, amount FROM ({TABLE_SIZES})
"""

RESET_WAREHOUSE = f"""
SELECT table_name, 0::BIGINT AS rows_created, row_count AS rows_loaded,
       0::BIGINT AS rows_reset, row_count AS rows_reloaded
FROM ({TABLE_SIZES})
"""

RECLAIM_OLD_LOADS = f"""
WITH visible AS (
    SELECT 1 AS stage, table_name, row_count FROM ({filter_sales_before("2024-01-01", TABLE_SIZES)})
    UNION ALL SELECT 2, table_name, row_count FROM ({filter_sales_before("2025-01-01", TABLE_SIZES)})
    UNION ALL SELECT 3, table_name, row_count FROM ({TABLE_SIZES})
)
SELECT stage, table_name, row_count AS visible_rows,
       row_count + lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY stage) AS stored_rows
FROM visible UNION ALL SELECT DISTINCT 4, table_name, 0, 0 FROM visible
"""

REFRESH_OVERLAP_WARNINGS = f"""{STAR}
SELECT product_id, product_name, type_count, count(sale_id) AS sale_count,
       (coalesce(sum(quantity), 0) * (type_count - 1))::BIGINT AS extra_quantity,
       (coalesce(sum(amount), 0) * (type_count - 1))::DECIMAL(33, 4) AS extra_amount
FROM products JOIN (SELECT product_id, count(*)::INT AS type_count FROM types GROUP BY 1) USING (product_id)
LEFT JOIN (FROM sales SEMI JOIN employees USING (employee_id)) USING (product_id)
WHERE type_count > 1 GROUP BY product_id, product_name, type_count
"""

UPSERT_DIM_EMPLOYEE = """
WITH opening AS (
    SELECT employee_id, role_id, employee_name, role_name, 1 AS load_no, false AS is_current
    FROM (FROM employees WHERE hired_at < '2024-01-01')
    LEFT JOIN (FROM employee_roles WHERE promoted_at < '2024-01-01') USING (employee_id)
),
today AS (
    SELECT employee_id, role_id, employee_name, role_name, 2,
           row_number() OVER (PARTITION BY employee_id ORDER BY promoted_at DESC, role_id DESC) = 1
    FROM employees LEFT JOIN employee_roles USING (employee_id)
)
SELECT row_number() OVER (ORDER BY min(load_no), employee_id, role_id) AS employee_key,
       employee_id, role_id, employee_name, role_name,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN min(load_no) = 2 THEN 'inserted' ELSE 'retired' END AS outcome,
       bool_or(is_current) AS is_current
FROM (FROM opening UNION ALL FROM today) GROUP BY employee_id, role_id, employee_name, role_name
"""

INFERRED_CUSTOMER_MEMBERS = """
SELECT row_number() OVER (ORDER BY customer_name IS NULL, customer_id) AS customer_key,
       customer_id, customer_name, customer_name IS NULL AS inferred, coalesce(sold, 0) AS sale_count
FROM customers FULL JOIN (SELECT customer_id, count(*) AS sold FROM sale_records GROUP BY 1) USING (customer_id)
"""

REFRESH_KEEPING_KEYS = f"""{STAR},
rekeyed AS (
    SELECT type_key::BIGINT AS type_key, category_key, employee_key, customer_key, store_key,
           if(channel_name = 'Loja Virtual', 2, 1)::BIGINT AS channel_key,
           month::BIGINT AS month_key, year::BIGINT AS year_key, quantity, amount
    FROM counted
    LEFT JOIN category_keys USING (category_id)
    LEFT JOIN store_keys USING (store_id)
    JOIN ({INFERRED_CUSTOMER_MEMBERS}) USING (customer_id)
    JOIN (FROM ({UPSERT_DIM_EMPLOYEE}) WHERE is_current) USING (employee_id)
)
{REPORT_CELLS.replace("FROM keyed", "FROM rekeyed")}
"""

EMPLOYEE_ROLE_HISTORY = """
WITH held AS (
    FROM employee_roles SEMI JOIN employees USING (employee_id)
    QUALIFY role_id = max(role_id) OVER (PARTITION BY employee_id, promoted_at)
)
SELECT employee_id, (row_number() OVER career)::INT AS version_no, role_id, role_name, salary, commission,
       promoted_at AS valid_from, lead(promoted_at) OVER career AS valid_to, valid_to IS NULL AS is_current
FROM held WINDOW career AS (PARTITION BY employee_id ORDER BY promoted_at)
"""
