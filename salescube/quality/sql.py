"""DuckDB reference queries for the data quality checks, used in tests to verify the Spark jobs."""

from salescube.cubes.sql import REPORT_CELLS, REPORT_GIDS
from salescube.plans.sql import STAR, TOTALS
from salescube.sources.schemas import SALE_FEED, SOURCE_TABLES

_KEYS = {
    **{
        table.name: (table.name, ", ".join(table.key))
        for table in SOURCE_TABLES.values()
    },
    "product_types": (
        "(SELECT DISTINCT product_id, kind FROM product_variants)",
        "product_id",
    ),
}
CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, concat_ws('|', {key}) AS key_value, count(*) AS row_count
    FROM {relation} GROUP BY {key} HAVING count(*) > 1
    """ for name, (relation, key) in _KEYS.items())

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
    FROM {table.name} ANTI JOIN {foreign_key.parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for table in SOURCE_TABLES.values()
    for foreign_key in table.foreign_keys
    for column in foreign_key.columns
)

CHECK_NOT_NULL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, {field.required} AND null_count > 0 AS violated
    FROM {table.name} WHERE {"upper(trim(dml, ' ')) <> 'DELETE'" if table is SALE_FEED else "true"}
    """ for table in SOURCE_TABLES.values() for field in table.fields)

_DIGITS = r"nullif(length(regexp_extract(trim({}::VARCHAR, ' '), '^-?0*([0-9]+)(\.[0-9]+)?$', 1)), 0)"
CHECK_BOUNDS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {limit} AS size_limit,
           max(size)::INT AS max_size, count(*) FILTER (size > {limit}) AS violations
    FROM (SELECT {f"length({field.name})" if field.length else _DIGITS.format(field.name)} AS size FROM {table.name})
    """
    for table in SOURCE_TABLES.values()
    for field in table.fields
    if (limit := field.length or field.digits)
)

RECONCILE_CUBE = f"""{STAR},
gids AS (SELECT unnest([{REPORT_GIDS}]) AS gid),
kept AS (SELECT gid, sum(quantity) AS quantity, sum(amount) AS amount FROM ({REPORT_CELLS}) GROUP BY gid),
omitted AS (
    SELECT gid, sum(quantity) AS quantity, sum(amount) AS amount FROM gids JOIN keyed
    ON (gid = 63 AND (type_key IS NULL OR category_key IS NULL)) OR (gid = 215 AND store_key IS NULL)
       OR (gid IN (236, 232) AND customer_key IS NULL)
    GROUP BY gid
)
SELECT gid, coalesce(kept.quantity, 0)::BIGINT AS stored_quantity,
       coalesce(kept.amount, 0)::DECIMAL(18, 2) AS stored_amount,
       coalesce(omitted.quantity, 0)::BIGINT AS omitted_quantity,
       coalesce(omitted.amount, 0)::DECIMAL(33, 4) AS omitted_amount,
       (stored_amount + omitted_amount - (SELECT coalesce(sum(amount), 0) FROM keyed))::DECIMAL(33, 4) AS rounding_drift
FROM gids LEFT JOIN kept USING (gid) LEFT JOIN omitted USING (gid)
"""

EXTRACT_LOSS_AUDIT = f"""{STAR}
SELECT year, month, count(*) AS source_rows, sum(amount)::DECIMAL(33, 4) AS source_amount,
       count(*) - count(times) AS dropped_rows, sum(if(times IS NULL, amount, 0))::DECIMAL(33, 4) AS dropped_amount,
       coalesce(sum(times - 1), 0)::BIGINT AS extra_rows,
       coalesce(sum((times - 1) * amount), 0)::DECIMAL(33, 4) AS extra_amount,
       source_rows - dropped_rows + extra_rows AS extracted_rows,
       (source_amount - dropped_amount + extra_amount)::DECIMAL(33, 4) AS extracted_amount
FROM sales LEFT JOIN (SELECT sale_id, count(*)::INT AS times FROM counted GROUP BY sale_id) USING (sale_id)
GROUP BY year, month
"""

LATE_ENTRY_AUDIT = f"""{STAR},
entries AS (
    SELECT *, greatest(sold_at::DATE, quantile_disc(sold_at::DATE, 0.5) OVER latest) AS entered,
           entered > last_day(sold_at) AS missed
    FROM sales WINDOW latest AS (ORDER BY sale_id ROWS 50 PRECEDING)
)
SELECT year, month, count(*) AS sale_count, count(*) FILTER (entered > sold_at::DATE) AS late_sales,
       max(entered - sold_at::DATE)::INT AS most_days_late, count(*) FILTER (missed) AS missed_sales,
       sum(if(missed, amount, 0))::DECIMAL(33, 4) AS missed_amount
FROM entries GROUP BY year, month
"""

UNUSED_DIMENSION_MEMBERS = f"""{STAR}
SELECT 'category' AS dimension_name, category_id AS member_id, category_name AS member_name
FROM categories ANTI JOIN counted USING (category_id)
UNION ALL SELECT 'employee', employee_id, employee_name FROM employees ANTI JOIN counted USING (employee_id)
UNION ALL SELECT 'customer', customer_id, customer_name FROM customers ANTI JOIN counted USING (customer_id)
UNION ALL SELECT 'store', store_id, city_name FROM located ANTI JOIN counted USING (store_id)
"""

DOUBLE_RUNG_SALES = f"""{STAR}
SELECT sale_id, min(sale_id) OVER copies AS original_sale_id, count(*) OVER copies AS group_size,
       amount AS excess_amount
FROM sales WINDOW copies AS (PARTITION BY customer_id, product_id, employee_id, sold_at, quantity, unit_price)
QUALIFY sale_id > original_sale_id
"""

SALES_OUTSIDE_EMPLOYMENT = f"""{STAR}
SELECT employee_id,
       CASE WHEN sold_at::DATE < hired_at::DATE THEN 'before_hire'
            WHEN sold_at::DATE > left_at::DATE THEN 'after_leaving' END AS problem,
       count(*) AS sale_count, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at, {TOTALS}
FROM sales JOIN employees USING (employee_id) WHERE problem IS NOT NULL GROUP BY ALL
"""

MISPLACED_PRICE_SALES = """
SELECT sale_id, product_id, unit_price,
       quantile_disc(unit_price, 0.5) FILTER (unit_price > 0) OVER (PARTITION BY product_id) AS median_price,
       (quantity::DECIMAL(19, 0) * (unit_price - median_price))::DECIMAL(23, 4) AS excess_amount
FROM sale_records QUALIFY unit_price <= 0 OR unit_price >= median_price * 5 OR unit_price * 5 <= median_price
"""

MATCH_RETURNS = f"""{STAR}
SELECT back.sale_id, bought.sale_id AS original_sale_id, (back.sold_at::DATE - bought.sold_at::DATE)::INT AS days_kept,
       -back.amount AS refund,
       (-back.quantity::DECIMAL(19, 0) * (back.unit_price - bought.unit_price))::DECIMAL(23, 4) AS excess_refund
FROM sales back LEFT JOIN sale_records bought
ON (bought.customer_id, bought.product_id) = (back.customer_id, back.product_id)
   AND bought.quantity > 0 AND bought.sold_at <= back.sold_at
WHERE back.quantity < 0
QUALIFY row_number() OVER (PARTITION BY back.sale_id ORDER BY bought.sold_at DESC, bought.sale_id DESC) = 1
"""

# Common table expression that selects each customer's valid, normalized phone numbers.
PHONE_BOOK = """
phone_book AS (
    SELECT DISTINCT customer_id, customer_name, number
    FROM (SELECT *, regexp_replace(unnest([home_phone, mobile_phone]), '[^0-9]', '', 'g') AS number FROM customers)
    WHERE length(number) >= 8 AND number <> repeat(number[1], length(number))
)
"""

DUPLICATE_CUSTOMERS = rf"""
WITH {PHONE_BOOK},
plain AS (
    SELECT customer_id, number,
           trim(regexp_replace(lower(strip_accents(customer_name)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS name
    FROM phone_book
),
paired AS (
    SELECT DISTINCT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           string_split(a.name, '') AS one, string_split(b.name, '') AS other
    FROM plain a JOIN plain b ON a.number = b.number AND a.customer_id < b.customer_id
    WHERE a.name <> '' AND b.name <> ''
),
-- levenshtein counts bytes, so each pair is spelled anew with one ASCII character per code point.
lettered AS (SELECT *, list_distinct(one || other) AS letters FROM paired)
SELECT customer_id_a, customer_id_b,
       levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN one], ''),
                   array_to_string([chr(list_position(letters, c)) FOR c IN other], ''))::INT AS name_distance
FROM lettered WHERE name_distance <= 2
"""
