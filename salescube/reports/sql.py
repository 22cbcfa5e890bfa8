"""Reference DuckDB SQL for the reports. Tests compare the Spark jobs' output against these queries."""

from salescube.plans.sql import STAR, TOTALS, filter_sales_before

SALES_BY_TYPE_CATEGORY = f"""{STAR}
SELECT type_name, category_name, {TOTALS} FROM counted JOIN categories USING (category_id)
WHERE type_name IS NOT NULL GROUP BY type_name, category_id, category_name
"""

SALES_BY_EMPLOYEE_MONTH = f"""{STAR}
SELECT employee_name, month_name, year, {TOTALS} FROM counted JOIN months USING (month)
GROUP BY employee_id, employee_name, month_name, year
"""

SALES_BY_EMPLOYEE = f"{STAR} SELECT employee_name, {TOTALS} FROM counted GROUP BY employee_id, employee_name"

SALES_BY_EMPLOYEE_STORE = f"""{STAR}
SELECT employee_name, city_name, state_code, {TOTALS} FROM counted JOIN located USING (store_id)
GROUP BY employee_id, employee_name, store_id, city_name, state_code
"""

SALES_BY_CUSTOMER_MONTH = f"""{STAR}
SELECT customer_name, month_name, year, {TOTALS}
FROM counted JOIN customers USING (customer_id) JOIN months USING (month)
GROUP BY customer_id, customer_name, month_name, year
"""

SALES_BY_CUSTOMER_CHANNEL_MONTH = f"""{STAR}
SELECT customer_name, channel_name, month_name, year, {TOTALS}
FROM counted JOIN customers USING (customer_id) JOIN months USING (month)
GROUP BY customer_id, customer_name, channel_name, month_name, year
"""

_REPORTS = {
    "sales_by_type_category": SALES_BY_TYPE_CATEGORY,
    "sales_by_employee_month": SALES_BY_EMPLOYEE_MONTH,
    "sales_by_employee": SALES_BY_EMPLOYEE,
    "sales_by_employee_store": SALES_BY_EMPLOYEE_STORE,
    "sales_by_customer_month": SALES_BY_CUSTOMER_MONTH,
    "sales_by_customer_channel_month": SALES_BY_CUSTOMER_CHANNEL_MONTH,
}

REPORT_PACK = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count, {TOTALS} FROM ({statement})"
    for name, statement in _REPORTS.items()
)

_ALL_REPORTS_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report_name, * FROM ({statement})"
    for name, statement in (
        _REPORTS | {"grand_total": f"{STAR} SELECT {TOTALS} FROM counted"}
    ).items()
)

PUBLISH_SQL_TABLES = f"""
SELECT load_no, report_name, type_name, category_name, employee_name, customer_name, city_name, state_code,
       channel_name, month_name, year, quantity, amount
FROM (SELECT 1 AS load_no, * FROM ({filter_sales_before("2025-01-01", _ALL_REPORTS_SQL)}) UNION ALL SELECT 2, * FROM ({_ALL_REPORTS_SQL}))
"""

EMPLOYEE_TIME_ROLLUP = f"""{STAR}
SELECT (3 - bit_count(grouping(employee_id, year, month)))::INT AS depth,
       employee_id, employee_name, year, month, {TOTALS}
FROM counted GROUP BY ROLLUP ((employee_id, employee_name), year, month)
"""

GEOGRAPHY_ROLLUP = f"""{STAR}
SELECT (3 - bit_count(grouping(city_id, store_id)))::INT AS depth, state_code, city_id, store_id,
       count(DISTINCT store_id) AS store_count, {TOTALS}
FROM counted JOIN located USING (store_id) GROUP BY state_code, ROLLUP (city_id, store_id)
"""

PRODUCT_DRILLDOWN = f"""{STAR},
levels AS (
    SELECT (3 - bit_count(grouping(category_id, product_id)))::INT AS depth, type_name, category_id, product_id,
           sum(quantity)::BIGINT AS quantity, sum(amount) AS exact
    FROM counted GROUP BY type_name, ROLLUP (category_id, product_id)
)
SELECT * EXCLUDE (exact), exact::DECIMAL(18, 2) AS amount,
       exact / nullif(sum(exact) OVER siblings, 0) AS parent_share,
       rank() OVER (siblings ORDER BY exact DESC) AS sibling_rank
FROM levels
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, type_name, NULL), if(depth > 2, category_id, NULL))
"""

_MONTH_COLUMNS = ", ".join(
    f"(sum(amount) FILTER (month = {m}))::DECIMAL(18, 2) AS m{m:02d}"
    for m in range(1, 13)
)
MONTH_CROSSTAB = f"""{STAR}
SELECT category_id, year, category_name, {_MONTH_COLUMNS}, sum(amount)::DECIMAL(18, 2) AS total
FROM counted JOIN categories USING (category_id) GROUP BY ALL
"""

STORE_TIME_COMPARISON = f"""{STAR},
sold AS (SELECT store_id, year * 12 + month - 1 AS number, sum(amount) AS exact FROM counted GROUP BY ALL),
calendar AS (
    SELECT store_id, opened, unnest(generate_series(opened, (SELECT max(number) FROM sold))) AS shown
    FROM (SELECT store_id, min(number) AS opened FROM sold GROUP BY store_id)
),
compared AS (
    SELECT store_id, (shown // 12)::INT AS year, (shown % 12 + 1)::INT AS month,
           sum(if(number = shown, exact, 0))::DECIMAL(18, 2) AS amount,
           sum(if(number BETWEEN shown - shown % 12 AND shown, exact, 0))::DECIMAL(18, 2) AS ytd_amount,
           sum(if(number BETWEEN shown - 11 AND shown, exact, 0))::DECIMAL(18, 2) AS trailing_amount,
           if(shown - 12 >= opened, sum(if(number = shown - 12, exact, 0)), NULL)::DECIMAL(18, 2) AS prior_year_amount
    FROM calendar JOIN sold USING (store_id) GROUP BY store_id, opened, shown
)
SELECT *, if(prior_year_amount > 0, (amount - prior_year_amount) / prior_year_amount, NULL) AS growth FROM compared
"""

CUSTOMERS_SERVED = f"""{STAR}
SELECT employee_id, store_id, city_name, state_code, count(sale_id) AS sale_count,
       count(DISTINCT (customer_id, sold_at)) FILTER (sale_id IS NOT NULL) AS baskets,
       count(DISTINCT customer_id) AS customer_count
FROM employees LEFT JOIN located USING (store_id) LEFT JOIN sale_records USING (employee_id) GROUP BY ALL
"""

MONTHLY_COMMISSION = f"""{STAR},
credited AS (
    SELECT sales.*, role_id, coalesce(commission, 0) AS rate
    FROM sales SEMI JOIN employees USING (employee_id)
    LEFT JOIN employee_roles held ON held.employee_id = sales.employee_id AND promoted_at <= sold_at
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY promoted_at DESC, role_id DESC) = 1
)
SELECT employee_id, year, month, role_id, {TOTALS}, sum(credited.amount * rate)::DECIMAL(18, 2) AS commission_due
FROM credited GROUP BY ALL
"""

QUERY_SOURCE_FILES = f"""{STAR}
SELECT (isodow(sold_at) - 1)::INT AS weekday, hour(sold_at)::INT AS hour, count(*) AS sale_count, {TOTALS}
FROM sales GROUP BY ALL
"""
