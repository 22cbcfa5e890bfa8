"""DuckDB reference queries that the tests compare against the Spark analytics jobs."""

from salescube.plans.sql import STAR, TOTALS
from salescube.quality.sql import PHONE_BOOK

TOP_CUSTOMERS_PER_STORE = f"""{STAR}
SELECT store_id, year,
       (row_number() OVER (PARTITION BY store_id, year ORDER BY amount DESC, customer_id))::INT AS place,
       customer_id, customer_name, quantity, amount
FROM (SELECT store_id, year, customer_id, {TOTALS} FROM counted GROUP BY ALL) JOIN customers USING (customer_id)
QUALIFY place <= 5
"""

CUSTOMER_RFM_SCORES = f"""{STAR},
buyers AS (
    SELECT customer_id, ((SELECT max(sold_at)::DATE FROM sales) - max(sold_at)::DATE)::INT AS recency_days,
           count(DISTINCT sold_at::DATE) AS visit_days, sum(amount)::DECIMAL(33, 4) AS spending
    FROM sales GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spending) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
"""

COHORT_RETENTION = """
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', sold_at)::DATE AS seen FROM sale_records WHERE quantity > 0
),
members AS (SELECT customer_id, min(seen) AS cohort_month FROM active GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, seen)::INT AS months_since, count(*) AS active_customers,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (customer_id) JOIN cohorts USING (cohort_month) GROUP BY cohort_month, seen, cohort_size
"""

CHANNEL_AT_SALE_TIME = f"""{STAR},
timed AS (
    SELECT *, EXISTS (
        FROM logins WHERE logins.customer_id = sales.customer_id AND coalesce(registered_at <= sold_at, true)
    ) AS was_online
    FROM sales
)
SELECT year, month, channel_name, if(was_online, 'Loja Virtual', 'Loja Física') AS channel_then,
       count(*) AS sale_count, {TOTALS}
FROM timed GROUP BY ALL
"""

CUSTOMER_HOUSEHOLDS = f"""
WITH RECURSIVE {PHONE_BOOK},
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM phone_book a JOIN phone_book b USING (number)
),
connected(customer_id, relative) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT customer_id, other FROM connected JOIN links ON relative = one
)
SELECT customer_id, min(relative) AS household_id, count(*) AS household_size FROM connected GROUP BY customer_id
"""

PRODUCT_ABC_CLASSES = f"""{STAR},
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS up_to, sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(amount)::DECIMAL(33, 4) AS revenue FROM sales GROUP BY product_id)
    WHERE revenue > 0 WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, up_to / total AS cumulative_share,
       CASE WHEN (up_to - revenue) * 100 < total * 80 THEN 'A' WHEN (up_to - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

SALES_VS_PURCHASES = f"""{STAR},
movements AS (
    SELECT product_id, year, month, quantity AS sold, amount AS earned FROM sales
    UNION ALL BY NAME
    SELECT product_id, year(bought_at)::INT AS year, month(bought_at)::INT AS month,
           quantity AS bought, quantity::DECIMAL(19, 0) * unit_cost AS spent
    FROM purchases
)
SELECT category_id, year, month,
       coalesce(sum(sold), 0)::BIGINT AS sold_quantity, coalesce(sum(earned), 0)::DECIMAL(18, 2) AS sold_amount,
       coalesce(sum(bought), 0)::BIGINT AS bought_quantity, coalesce(sum(spent), 0)::DECIMAL(18, 2) AS bought_amount
FROM movements JOIN products USING (product_id) GROUP BY ALL
"""

MARGIN_AT_LAST_COST = f"""{STAR},
costs AS (
    SELECT product_id, bought_at, arg_max(unit_cost, purchase_id) AS unit_cost FROM purchases
    WHERE bought_at IS NOT NULL AND purchases.unit_cost IS NOT NULL GROUP BY ALL
)
SELECT sales.product_id, year, count(unit_cost) AS costed_sales, count(*) - count(unit_cost) AS uncosted_sales,
       sum(if(unit_cost IS NULL, 0, amount))::DECIMAL(33, 4) AS revenue,
       coalesce(sum(quantity::DECIMAL(19, 0) * unit_cost), 0)::DECIMAL(33, 4) AS total_cost,
       (revenue - total_cost)::DECIMAL(33, 4) AS margin
FROM sales ASOF LEFT JOIN costs ON sales.product_id = costs.product_id AND sold_at >= bought_at
GROUP BY sales.product_id, year
"""

STOCK_SHORTFALL_PERIODS = """
WITH movements AS (
    SELECT product_id, bought_at::DATE AS day, quantity FROM purchases
    WHERE bought_at IS NOT NULL AND quantity IS NOT NULL
    UNION ALL SELECT product_id, sold_at::DATE, -quantity FROM sale_records
),
levels AS (
    SELECT DISTINCT product_id, day, sum(quantity) OVER (PARTITION BY product_id ORDER BY day) AS stock FROM movements
),
recoveries AS (
    SELECT *, min(day) FILTER (stock >= 0) OVER (PARTITION BY product_id ORDER BY day DESC) AS recovered_date
    FROM levels
)
SELECT product_id, min(day) AS start_date, recovered_date, min(stock)::BIGINT AS lowest_stock
FROM recoveries WHERE stock < 0 GROUP BY product_id, recovered_date
"""

MONTH_END_STOCK_VALUE = """
WITH bought AS (FROM purchases WHERE bought_at IS NOT NULL AND quantity IS NOT NULL),
movements AS (
    SELECT product_id, date_trunc('month', bought_at) AS moved_in, quantity FROM bought
    UNION ALL SELECT product_id, date_trunc('month', sold_at), -quantity FROM sale_records
),
calendar AS (
    SELECT product_id,
           unnest(generate_series(min(moved_in), (SELECT max(moved_in) FROM movements), INTERVAL 1 MONTH)) AS opening
    FROM movements GROUP BY product_id
),
levels AS (
    SELECT product_id, opening, sum(quantity) AS on_hand
    FROM calendar JOIN movements USING (product_id) WHERE moved_in <= opening GROUP BY ALL
),
layers AS (
    SELECT product_id, opening, bought_at, unit_cost,
           least(quantity, on_hand + quantity - sum(quantity) OVER newest_first) AS units
    FROM levels JOIN bought USING (product_id) WHERE quantity > 0 AND date_trunc('month', bought_at) <= opening
    WINDOW newest_first AS (PARTITION BY product_id, opening ORDER BY bought_at DESC, purchase_id DESC)
    QUALIFY units > 0
)
SELECT product_id, year(opening)::INT AS year, month(opening)::INT AS month, on_hand::BIGINT AS on_hand,
       coalesce(sum(units::DECIMAL(20, 0) * unit_cost), 0)::DECIMAL(33, 2) AS stock_value,
       (greatest(on_hand, 0) - coalesce(sum(units) FILTER (unit_cost IS NOT NULL), 0))::BIGINT AS unvalued_units,
       min(bought_at) AS oldest_bought_at
FROM levels LEFT JOIN layers USING (product_id, opening) GROUP BY product_id, opening, on_hand
"""

BASKET_PRODUCT_PAIRS = """
WITH contents AS (SELECT DISTINCT customer_id, employee_id, sold_at, product_id FROM sale_records WHERE quantity > 0),
tallied AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (customer_id, employee_id, sold_at)) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM tallied a JOIN tallied b USING (customer_id, employee_id, sold_at) WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3
"""

FREQUENT_CATEGORY_SETS = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, employee_id, sold_at) AS basket, category_id
    FROM sale_records JOIN products USING (product_id) WHERE quantity > 0
),
overall AS (SELECT max(basket) AS total FROM contents),
grown(basket, ids, total) AS (
    SELECT DISTINCT basket, []::BIGINT[], total FROM contents, overall
    UNION ALL
    SELECT basket, list_append(ids, category_id), total FROM grown JOIN contents USING (basket)
    WHERE len(ids) = 0 OR category_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, category_id) * 200 >= greatest(1000, total)
)
SELECT array_to_string(ids, ',') AS category_ids, len(ids)::INT AS set_size, count(*) AS baskets,
       count(*) / total AS support
FROM grown WHERE len(ids) > 0 GROUP BY ids, total
"""

STORE_HIERARCHY = """
WITH RECURSIVE below(store_id, top_store_id, depth) AS (
    SELECT store_id, store_id, 0 FROM stores
    WHERE head_store_id IS NULL OR head_store_id = store_id OR head_store_id NOT IN (SELECT store_id FROM stores)
    UNION ALL
    SELECT stores.store_id, top_store_id, depth + 1 FROM below JOIN stores ON head_store_id = below.store_id
    WHERE head_store_id <> stores.store_id
)
SELECT store_id, top_store_id, depth, top_store_id IS NULL AS looped FROM stores LEFT JOIN below USING (store_id)
"""

STORE_HIERARCHY_SALES = f"""{STAR},
family(head, member) AS (
    SELECT store_id, store_id FROM stores UNION SELECT head, store_id FROM family JOIN stores ON head_store_id = member
)
SELECT head AS store_id, count(*) - 1 AS branch_count,
       coalesce(sum(amount) FILTER (member = head), 0)::DECIMAL(18, 2) AS own_amount,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount
FROM family LEFT JOIN (SELECT store_id AS member, sum(amount) AS amount FROM counted GROUP BY ALL) USING (member)
GROUP BY head
"""
