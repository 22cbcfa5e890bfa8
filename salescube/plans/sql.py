"""DuckDB reference queries for the star schema, used in tests to verify the Spark plans."""

# Common table expressions shared by the reference queries in all packages.
STAR = """
WITH RECURSIVE
kinds(kind, type_key, type_name) AS (
    VALUES ('food', 1, 'Alimento'), ('electronics', 2, 'Eletro'), ('clothing', 3, 'Vestuario')
),
months AS (
    SELECT number AS month, name AS month_name
    FROM unnest(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
                 'Outubro', 'Novembro', 'Dezembro']) WITH ORDINALITY AS names(name, number)
),
sales AS (
    SELECT *, month(sold_at)::INT AS month, year(sold_at)::INT AS year,
           (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(23, 4) AS amount,
           if(customer_id IN (SELECT customer_id FROM logins), 'Loja Virtual', 'Loja Física') AS channel_name
    FROM sale_records
),
types AS (SELECT DISTINCT product_id, type_key, type_name FROM product_variants JOIN kinds USING (kind)),
counted AS (
    SELECT sales.*, category_id, store_id, employee_name, type_key, type_name
    FROM sales JOIN products USING (product_id) JOIN employees USING (employee_id)
    LEFT JOIN types USING (product_id)
),
located AS (SELECT store_id, city_id, city_name, state_code FROM stores JOIN addresses USING (address_id)),
category_keys AS (SELECT row_number() OVER (ORDER BY category_id) AS category_key, * FROM categories),
customer_keys AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * FROM customers),
store_keys AS (SELECT row_number() OVER (ORDER BY store_id) AS store_key, * FROM located),
employee_keys AS (
    SELECT row_number() OVER (ORDER BY employee_id, role_id) AS employee_key,
           employee_id, role_id, employee_name, role_name
    FROM employees LEFT JOIN employee_roles USING (employee_id)
),
keyed AS (
    SELECT type_key::BIGINT AS type_key, category_key, employee_key, customer_key, store_key,
           if(channel_name = 'Loja Virtual', 2, 1)::BIGINT AS channel_key,
           month::BIGINT AS month_key, year::BIGINT AS year_key, quantity, amount
    FROM counted
    LEFT JOIN category_keys USING (category_id)
    LEFT JOIN customer_keys USING (customer_id)
    LEFT JOIN store_keys USING (store_id)
    JOIN (SELECT employee_id, max(employee_key) AS employee_key FROM employee_keys GROUP BY 1) USING (employee_id)
)
"""

TOTALS = "coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount"


def build_cube_sql(table: str, dimensions: str, measures: str = TOTALS) -> str:
    """Build a CUBE query over comma-separated dimensions, excluding cells where a grouped dimension is null."""
    not_null_predicate = " AND ".join(
        f"(grouping({d}) = 1 OR {d} IS NOT NULL)" for d in dimensions.split(", ")
    )
    return f"""
    SELECT {dimensions}, grouping({dimensions})::INT AS gid, {measures}
    FROM {table} GROUP BY CUBE ({dimensions}) HAVING {not_null_predicate}
    """


def filter_sales_before(cutoff_date: str, query: str) -> str:
    """Restrict a query built on ``STAR`` to sales before ``cutoff_date``."""
    return query.replace(
        "FROM sale_records", f"FROM sale_records WHERE sold_at < '{cutoff_date}'"
    )


ATOMIC_SALES = f"""{STAR}
SELECT customer_id, employee_id, category_id, store_id, month, year, quantity, amount, type_name, channel_name
FROM counted
"""

KEYED_SALES = f"{STAR} SELECT * FROM keyed"

PRODUCT_TYPES = f"""{STAR}
SELECT product_id, type_name, count(*) AS variant_count, (count(*) OVER (PARTITION BY product_id))::INT AS type_count
FROM product_variants JOIN kinds USING (kind) GROUP BY product_id, type_name
"""
