"""The load rules and the reports stated as plain SQL (DuckDB dialect).

Each constant states, in SQL over the source tables registered as views
(``sales_feed``, ``customer_feed``, ``product_feed``, ``region_sheet``), what
the Spark job of the same name returns. The tests run both and compare them;
the SQL is an independent statement of the rules, not a second engine.
"""

from __future__ import annotations

# Outer white space: the Unicode White_Space characters.
_WS = r"[\s\x{0b}\x{85}\p{Z}]"

STAR_CTES = rf"""
WITH base_alias(key, value, prio) AS (VALUES
  ('europe central', 'Europe Central', 1), ('east', 'Europe East', 2), ('west', 'Europe West', 3),
  ('north', 'North America', 4), ('south', 'South America', 5), ('asia', 'Asia Pacific', 6),
  ('emea', 'Europe Middle East Africa', 7), ('europe', 'Europe Central', 8), ('america', 'North America', 9),
  ('apj', 'Asia Pacific', 10), ('north america', 'North America', 11), ('south america', 'South America', 12),
  ('europe west', 'Europe West', 13), ('europe east', 'Europe East', 14), ('asia pacific', 'Asia Pacific', 15),
  ('europe middle east africa', 'Europe Middle East Africa', 16)),
sheet_names AS (
  SELECT name, min(row_no) AS first_row FROM (
    SELECT regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') AS name, row_no FROM region_sheet)
  WHERE name IS NOT NULL AND name <> '' GROUP BY name),
sheet_keys AS (
  SELECT lower(name) AS key, arg_max(name, first_row) AS value, min(first_row) AS first_row
  FROM sheet_names GROUP BY lower(name)),
alias AS (
  SELECT coalesce(b.key, n.key) AS key, coalesce(n.value, b.value) AS value,
         coalesce(b.prio, 1000 + n.first_row) AS prio
  FROM base_alias b FULL OUTER JOIN sheet_keys n ON b.key = n.key),
labels AS (
  SELECT DISTINCT region AS raw, lower(regexp_replace(region, '^{_WS}+|{_WS}+$', '', 'g')) AS s
  FROM sales_feed WHERE region IS NOT NULL AND region <> ''),
exact_match AS (SELECT l.raw, a.value FROM labels l JOIN alias a ON a.key = l.s),
partial_match AS (
  SELECT l.raw, arg_min(a.value, a.prio) AS value FROM labels l
  JOIN alias a ON contains(a.key, l.s) OR contains(l.s, a.key) GROUP BY l.raw),
resolved AS (
  SELECT l.raw, l.s, coalesce(e.value, p.value) AS region_name,
         CASE WHEN e.value IS NOT NULL THEN 'exact' WHEN p.value IS NOT NULL THEN 'partial' ELSE 'none' END AS match_kind
  FROM labels l LEFT JOIN exact_match e ON e.raw = l.raw LEFT JOIN partial_match p ON p.raw = l.raw),
dim_product AS (
  SELECT product_id, product_name, category, subcategory FROM product_feed
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_file, record_no) = 1),
dim_customer AS (
  SELECT customer_id, customer_name, segment, country FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_file, record_no) = 1),
parsed AS (
  SELECT s.*,
    CASE WHEN regexp_full_match(order_date, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(order_date, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}')
           THEN try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')::DATE END AS d,
    CASE WHEN try_cast(quantity AS DOUBLE) = floor(try_cast(quantity AS DOUBLE))
          AND abs(try_cast(quantity AS DOUBLE)) <= 2147483647 THEN try_cast(quantity AS DOUBLE)::INTEGER END AS q,
    try_cast(unit_price AS DECIMAL(18,6)) AS p,
    CASE WHEN discount IS NULL OR discount = '' THEN 0::DECIMAL(18,6) ELSE try_cast(discount AS DECIMAL(18,6)) END AS disc,
    r.region_name AS resolved_region,
    s.product_id IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL) AS known_product,
    s.customer_id IN (SELECT customer_id FROM customer_feed) AS known_customer
  FROM sales_feed s LEFT JOIN resolved r ON r.raw = s.region),
evaluated AS (
  SELECT *, CASE
    WHEN d IS NULL THEN 'bad_date'
    WHEN NOT coalesce(known_product, false) THEN 'unknown_product'
    WHEN NOT coalesce(known_customer, false) THEN 'unknown_customer'
    WHEN resolved_region IS NULL OR resolved_region NOT IN (SELECT name FROM sheet_names) THEN 'unknown_region'
    WHEN q IS NULL OR q <= 0 THEN 'bad_quantity'
    WHEN p IS NULL OR p < 0 OR abs(round_even(p, 2)) >= 100000000 THEN 'bad_price'
    WHEN disc IS NULL OR disc < 0 OR disc > 1 THEN 'bad_discount'
    WHEN abs(round_even(q * p, 2)) >= 10000000000 THEN 'bad_total'
  END AS reject_reason
  FROM parsed),
facts_full AS (
  SELECT sale_id AS order_id, d AS order_date, product_id, customer_id, resolved_region AS region_name,
         q AS quantity, round_even(p, 2)::DECIMAL(10,2) AS unit_price, round_even(disc, 2)::DECIMAL(4,2) AS discount,
         round_even(q * p, 2)::DECIMAL(12,2) AS total_amount, load_file, arrived_at
  FROM evaluated WHERE reject_reason IS NULL),
facts AS (
  SELECT * EXCLUDE (arrived_at) FROM facts_full
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, load_file, order_date DESC,
    product_id DESC, customer_id DESC, region_name DESC, quantity DESC, unit_price DESC, discount DESC, total_amount DESC) = 1)
"""

REVENUE_BY_CATEGORY = STAR_CTES + """
SELECT p.category, sum(f.total_amount)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS order_count
FROM facts f JOIN dim_product p USING (product_id) GROUP BY p.category
"""

MONTHLY_SALES_TREND = STAR_CTES + """
SELECT year, month, sum(total_amount)::DECIMAL(22,2) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS unique_customers, printf('%d-%02d', year, month) AS year_month
FROM (SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, total_amount, customer_id FROM facts)
GROUP BY year, month
"""

SALES_BY_REGION = STAR_CTES + """
SELECT region_name, sum(total_amount)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS orders
FROM facts GROUP BY region_name
"""

CUSTOMER_SEGMENTS = STAR_CTES + """
SELECT c.segment, count(DISTINCT f.customer_id)::BIGINT AS customer_count,
       sum(f.total_amount)::DECIMAL(22,2) AS total_revenue
FROM facts f JOIN dim_customer c USING (customer_id) GROUP BY c.segment
"""

QUARTERLY_PERFORMANCE = STAR_CTES + """
SELECT year, quarter, sum(total_amount)::DECIMAL(22,2) AS revenue, printf('%d-Q%d', year, quarter) AS year_quarter
FROM (SELECT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter, total_amount FROM facts)
GROUP BY year, quarter
"""

REVENUE_KPIS = STAR_CTES + """
SELECT coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS total_revenue,
       count(DISTINCT (year(order_date), month(order_date)))::BIGINT AS months_with_sales,
       CASE WHEN count(*) > 0 THEN sum(total_amount)::DOUBLE
            / count(DISTINCT (year(order_date), month(order_date))) END AS avg_monthly_revenue
FROM facts
"""

TOP_PRODUCTS = STAR_CTES + """
SELECT row_number() OVER (ORDER BY revenue DESC, product_name)::INTEGER AS position, product_name, revenue, units_sold
FROM (SELECT p.product_name, sum(f.total_amount)::DECIMAL(22,2) AS revenue, sum(f.quantity)::BIGINT AS units_sold
      FROM facts f JOIN dim_product p USING (product_id) GROUP BY p.product_name)
ORDER BY revenue DESC, product_name LIMIT 10
"""

TOP_CUSTOMERS = STAR_CTES + """
SELECT row_number() OVER (ORDER BY lifetime_value DESC, customer_name)::INTEGER AS position, customer_name, lifetime_value
FROM (SELECT c.customer_name, sum(f.total_amount)::DECIMAL(22,2) AS lifetime_value
      FROM facts f JOIN dim_customer c USING (customer_id) GROUP BY c.customer_name)
ORDER BY lifetime_value DESC, customer_name LIMIT 10
"""

SALES_SUMMARY_VIEW = STAR_CTES + """
SELECT year(f.order_date)::INTEGER AS year, month(f.order_date)::INTEGER AS month, f.region_name, p.category, c.segment,
       count(*)::BIGINT AS total_orders, sum(f.quantity)::BIGINT AS total_quantity,
       sum(f.total_amount)::DECIMAL(22,2) AS total_revenue,
       sum(f.total_amount)::DOUBLE / count(DISTINCT f.customer_id) AS avg_revenue_per_customer
FROM facts f JOIN dim_product p USING (product_id) JOIN dim_customer c USING (customer_id)
GROUP BY 1, 2, 3, 4, 5
"""

MONTHLY_SALES_SUMMARY = STAR_CTES + """
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       sum(total_amount)::DECIMAL(22,2) AS monthly_revenue, count(DISTINCT customer_id)::BIGINT AS unique_customers,
       count(*)::BIGINT AS total_orders
FROM facts GROUP BY 1, 2
"""

WAREHOUSE_INCREMENTAL_LOAD = STAR_CTES + """
SELECT order_id, order_date, product_id, customer_id, region_name, quantity, unit_price, discount, total_amount, load_file
FROM facts
"""

LOAD_UNKNOWN_MEMBERS = STAR_CTES + f"""
, by_country AS (
  SELECT country, regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') AS home FROM region_sheet WHERE country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY row_no) = 1),
homes AS (SELECT customer_id, home FROM dim_customer LEFT JOIN by_country USING (country)),
taken AS (
  SELECT sale_id AS order_id, d AS order_date,
         CASE WHEN known_product THEN e.product_id ELSE 'Unknown' END AS product_id,
         CASE WHEN known_customer THEN e.customer_id ELSE 'Unknown' END AS customer_id,
         CASE WHEN resolved_region IN (SELECT name FROM sheet_names) THEN resolved_region ELSE coalesce(home, 'Other') END AS region_name,
         q AS quantity, round_even(p, 2)::DECIMAL(10,2) AS unit_price, round_even(disc, 2)::DECIMAL(4,2) AS discount,
         round_even(q * p, 2)::DECIMAL(12,2) AS total_amount, load_file, reject_reason IS NULL AS known, arrived_at
  FROM evaluated e LEFT JOIN homes h ON h.customer_id = e.customer_id
  WHERE d IS NOT NULL AND q > 0 AND p >= 0 AND round_even(p, 2) < 100000000 AND disc BETWEEN 0 AND 1
    AND round_even(q * p, 2) < 10000000000)
SELECT * EXCLUDE (arrived_at) FROM taken
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, load_file, order_date DESC, product_id DESC,
  customer_id DESC, region_name DESC, quantity DESC, unit_price DESC, discount DESC, total_amount DESC, known DESC) = 1
"""

ACTIVE_CUSTOMER_BALANCE = STAR_CTES + """
, bought AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM facts),
months AS (SELECT unnest(generate_series(min(m), max(m))) AS m FROM bought),
state AS (  -- one row per month and customer that bought in it or before
  SELECT t.m, customer_id, max(b.m) = t.m AS buys, min(b.m) = t.m AS new, max(b.m) > t.m - 3 AS active,
         coalesce(max(b.m) FILTER (b.m < t.m) > t.m - 4, false) AS was_active, max(b.m) > t.m - 12 AS yearly
  FROM months t JOIN bought b ON b.m <= t.m GROUP BY t.m, customer_id)
SELECT printf('%d-%02d', (m // 12)::BIGINT, (m % 12 + 1)::BIGINT) AS year_month,
       count(*) FILTER (active) AS active_customers, count(*) FILTER (new) AS new_customers,
       count(*) FILTER (buys AND NOT new AND NOT was_active) AS returned_customers,
       count(*) FILTER (was_active AND NOT active) AS lapsed_customers, count(*) FILTER (yearly) AS yearly_customers
FROM state GROUP BY m
"""

LOAD_FACT_SALES = STAR_CTES + """
SELECT order_id, order_date, product_id, customer_id, region_name, quantity, unit_price, discount, total_amount, load_file
FROM facts_full
"""

SPLIT_REJECTED_SALES = STAR_CTES + """
SELECT sale_id, order_date, customer_id, product_id, region, quantity, unit_price, discount, load_file, reject_reason
FROM evaluated WHERE reject_reason IS NOT NULL
"""

LOAD_AUDIT_COUNTS = STAR_CTES + """
SELECT coalesce(reject_reason, 'loaded') AS outcome, count(*)::BIGINT AS line_count FROM evaluated GROUP BY 1
"""

NORMALIZE_REGION_LABELS = STAR_CTES + """
, counted AS (SELECT region AS raw_label, count(*)::BIGINT AS line_count FROM sales_feed GROUP BY region)
SELECT c.raw_label,
  CASE WHEN c.raw_label IS NULL OR c.raw_label = '' THEN NULL
       WHEN r.region_name IS NOT NULL THEN r.region_name
       ELSE array_to_string(list_transform(string_split(r.s, ''), lambda ch, i:
              CASE WHEN i = 1 OR NOT regexp_matches(string_split(r.s, '')[i - 1], '\\p{L}') THEN upper(ch)
                   ELSE lower(ch) END), '') END AS resolved,
  CASE WHEN c.raw_label IS NULL OR c.raw_label = '' THEN NULL ELSE r.match_kind END AS match_kind,
  coalesce(r.region_name IN (SELECT name FROM sheet_names), false) AS loads,
  c.line_count
FROM counted c LEFT JOIN resolved r ON r.raw = c.raw_label
"""

NET_SALES_AMOUNT = STAR_CTES + """
SELECT order_id, total_amount AS gross_amount,
       round(quantity * unit_price * (1 - coalesce(discount, 0)), 2)::DECIMAL(12,2) AS net_amount
FROM facts
"""

HOT_KEY_REVENUE_SPLIT = STAR_CTES + """
, top AS (SELECT customer_id FROM facts GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT region_name, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       customer_id IN (SELECT customer_id FROM top) AS is_top_account,
       sum(total_amount)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS lines,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM facts GROUP BY 1, 2, 3, 4
"""

CUSTOMER_LIFETIME_SUMMARY = STAR_CTES + """
SELECT customer_id, count(*)::BIGINT AS orders, sum(total_amount)::DECIMAL(22,2) AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT (year(order_date), month(order_date)))::INTEGER AS active_months,
       sum(total_amount)::DOUBLE / count(*) AS avg_line_value
FROM facts GROUP BY customer_id
"""

LOAD_RECONCILIATION = STAR_CTES + """
SELECT load_file, min(arrived_at) AS arrived_at, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS loaded,
       count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected,
       coalesce(sum(round_even(q * p, 2)) FILTER (WHERE reject_reason IS NULL), 0)::DECIMAL(22,2) AS loaded_revenue
FROM evaluated GROUP BY load_file
"""

SOURCE_ROW_COUNTS = """
SELECT 'sales_feed' AS source, count(*)::BIGINT AS row_count FROM sales_feed
UNION ALL SELECT 'customer_feed', count(*)::BIGINT FROM customer_feed
UNION ALL SELECT 'product_feed', count(*)::BIGINT FROM product_feed
UNION ALL SELECT 'region_sheet', count(*)::BIGINT FROM region_sheet
"""

CUSTOMERS_PER_SEGMENT = """
SELECT segment, count(*)::BIGINT AS record_count FROM customer_feed GROUP BY segment
"""

PRODUCTS_PER_CATEGORY = STAR_CTES + """
SELECT category, count(*)::BIGINT AS product_count FROM dim_product GROUP BY category
"""

DISTINCT_SOURCE_VALUES = """
SELECT 'region' AS kind, region AS value, count(*)::BIGINT AS occurrences FROM sales_feed GROUP BY region
UNION ALL SELECT 'order_date', order_date, count(*)::BIGINT FROM sales_feed GROUP BY order_date
UNION ALL SELECT 'product_id', product_id, count(*)::BIGINT FROM sales_feed GROUP BY product_id
UNION ALL SELECT 'category', category, count(*)::BIGINT FROM product_feed GROUP BY category
"""

ARRIVAL_LAG_PROFILE = STAR_CTES + """
SELECT (arrived_at::DATE - d)::INTEGER AS lag_days, count(*)::BIGINT AS line_count,
       (arrived_at::DATE - d) > 7 AS late
FROM parsed WHERE d IS NOT NULL GROUP BY 1, 3
"""

NET_REVENUE_KPIS = STAR_CTES + """
, n AS (SELECT *, round(quantity * unit_price * (1 - coalesce(discount, 0)), 2)::DECIMAL(12,2) AS net FROM facts)
SELECT coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS gross_revenue, coalesce(sum(net), 0)::DECIMAL(22,2) AS net_revenue,
       (coalesce(sum(total_amount), 0) - coalesce(sum(net), 0))::DECIMAL(22,2) AS discount_given,
       count(DISTINCT (year(order_date), month(order_date)))::BIGINT AS months_with_sales,
       CASE WHEN count(*) > 0 THEN sum(net)::DECIMAL(22,2)::DOUBLE
            / count(DISTINCT (year(order_date), month(order_date))) END AS avg_monthly_net
FROM n
"""

CUSTOMER_REGION_LOOKUP = STAR_CTES + f"""
, by_country AS (
  SELECT country, regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') AS region_name
  FROM region_sheet WHERE country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY row_no) = 1)
SELECT c.customer_id, c.country, coalesce(b.region_name, 'Other') AS region_name
FROM dim_customer c LEFT JOIN by_country b ON b.country = c.country
"""

CATEGORY_PRODUCT_RANK = STAR_CTES + """
, per AS (SELECT product_id, sum(total_amount) AS revenue, sum(quantity) AS units FROM facts GROUP BY product_id)
SELECT per.product_id, p.product_name, p.category, per.revenue::DECIMAL(22,2) AS revenue, per.units::BIGINT AS units,
       row_number() OVER (PARTITION BY p.category ORDER BY per.revenue DESC, per.product_id)::INTEGER AS rank_in_category,
       per.revenue::DOUBLE / (sum(per.revenue) OVER (PARTITION BY p.category))::DOUBLE AS category_share
FROM per JOIN dim_product p USING (product_id)
"""

MONTHLY_REVENUE_GROWTH = STAR_CTES + """
, m AS (SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
               sum(total_amount)::DECIMAL(22,2) AS revenue FROM facts GROUP BY 1, 2)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN 100.0 * (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth_pct
FROM m LEFT JOIN m p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

CUSTOMER_COHORT_RETENTION = STAR_CTES + """
, active AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi FROM facts),
first_month AS (SELECT customer_id, min(mi) AS c FROM active GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS cohort_size FROM first_month GROUP BY c)
SELECT printf('%d-%02d', (f.c // 12)::BIGINT, (f.c % 12 + 1)::BIGINT) AS cohort, (a.mi - f.c)::INTEGER AS months_since,
       count(*)::BIGINT AS active_customers, any_value(s.cohort_size)::BIGINT AS cohort_size,
       count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM active a JOIN first_month f USING (customer_id) JOIN sizes s ON s.c = f.c
GROUP BY f.c, a.mi - f.c
"""

LOAD_DIM_PRODUCT = STAR_CTES + """
, firsts AS (SELECT * FROM product_feed QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_file, record_no) = 1)
SELECT row_number() OVER (ORDER BY load_file, record_no)::BIGINT AS product_key, product_id, product_name, category,
       subcategory, round_even(try_cast(unit_price AS DECIMAL(18,6)), 2)::DECIMAL(10,2) AS unit_price
FROM firsts
"""

LOAD_DIM_CUSTOMER = """
WITH firsts AS (SELECT * FROM customer_feed
                QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_file, record_no) = 1)
SELECT row_number() OVER (ORDER BY load_file, record_no)::BIGINT AS customer_key, customer_id, customer_name, segment,
       country, city
FROM firsts
"""

LOAD_DIM_REGION = f"""
WITH named AS (SELECT regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') AS region_name, country, continent, row_no
               FROM region_sheet),
firsts AS (SELECT * FROM named WHERE region_name IS NOT NULL AND region_name <> ''
           QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY row_no) = 1)
SELECT row_number() OVER (ORDER BY row_no)::BIGINT AS region_key, region_name, country, continent FROM firsts
"""

STAR_JOIN_VIEW = STAR_CTES + f"""
, dim_region AS (SELECT region_name, continent FROM (
    SELECT regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') AS region_name, continent, row_no FROM region_sheet)
  WHERE region_name IS NOT NULL AND region_name <> ''
  QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY row_no) = 1)
SELECT f.order_id, f.order_date AS full_date, year(f.order_date)::INTEGER AS year, quarter(f.order_date)::INTEGER AS quarter,
       month(f.order_date)::INTEGER AS month, f.product_id, p.product_name, p.category, p.subcategory,
       f.customer_id, c.customer_name, c.segment, c.country AS customer_country, f.region_name, r.continent,
       f.quantity, f.unit_price, f.discount, f.total_amount
FROM facts f JOIN dim_product p USING (product_id) JOIN dim_customer c USING (customer_id)
JOIN dim_region r USING (region_name)
"""

REGION_REVENUE_SHARE = STAR_CTES + """
, r AS (SELECT region_name, sum(total_amount)::DECIMAL(22,2) AS revenue FROM facts GROUP BY region_name)
SELECT region_name, revenue, revenue::DOUBLE * 100.0 / (sum(revenue) OVER ())::DOUBLE AS share_pct FROM r
"""

SEGMENT_REVENUE_SHARE = STAR_CTES + """
, r AS (SELECT c.segment, sum(f.total_amount)::DECIMAL(22,2) AS total_revenue
        FROM facts f JOIN dim_customer c USING (customer_id) GROUP BY c.segment)
SELECT segment, total_revenue, total_revenue::DOUBLE * 100.0 / (sum(total_revenue) OVER ())::DOUBLE AS share_pct FROM r
"""

SALES_BY_CONTINENT = STAR_CTES + f"""
, dim_region AS (SELECT region_name, continent FROM (
    SELECT regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') AS region_name, continent, row_no FROM region_sheet)
  WHERE region_name IS NOT NULL AND region_name <> ''
  QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY row_no) = 1)
SELECT r.continent, sum(f.total_amount)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS orders,
       count(DISTINCT f.region_name)::BIGINT AS regions
FROM facts f JOIN dim_region r USING (region_name) GROUP BY r.continent
"""

WEEKDAY_SALES_PROFILE = STAR_CTES + """
SELECT dayname(order_date) AS day_of_week, isodow(order_date) IN (6, 7) AS is_weekend,
       sum(total_amount)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS orders,
       count(DISTINCT order_date)::BIGINT AS days
FROM facts GROUP BY 1, 2
"""

SALES_CUBE = STAR_CTES + """
SELECT year(f.order_date)::INTEGER AS year, quarter(f.order_date)::INTEGER AS quarter,
       grouping(f.region_name) = 1 AS all_regions, f.region_name,
       grouping(p.category) = 1 AS all_categories, p.category,
       sum(f.total_amount)::DECIMAL(22,2) AS revenue, sum(f.quantity)::BIGINT AS units,
       count(*)::BIGINT AS lines, count(DISTINCT f.customer_id)::BIGINT AS customers
FROM facts f JOIN dim_product p USING (product_id)
GROUP BY GROUPING SETS ((), (year(f.order_date)), (year(f.order_date), quarter(f.order_date))),
         GROUPING SETS ((), (f.region_name)), GROUPING SETS ((), (p.category))
"""

MONTHLY_REVENUE_RESTATEMENT = STAR_CTES + """
, landed AS (SELECT load_file, min(arrived_at) AS arrived_at FROM sales_feed GROUP BY load_file)
, added AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, strftime(arrived_at, '%Y-%m') AS arrival_month,
         count(*)::BIGINT AS added_lines, sum(total_amount)::DECIMAL(22,2) AS added_revenue
  FROM facts JOIN landed USING (load_file) GROUP BY 1, 2)
SELECT *, (sum(added_revenue) OVER (PARTITION BY order_month ORDER BY arrival_month))::DECIMAL(22,2) AS revenue_so_far,
       sum(added_revenue) OVER (PARTITION BY order_month ORDER BY arrival_month)::DOUBLE
       / nullif(sum(added_revenue) OVER (PARTITION BY order_month), 0)::DOUBLE AS share_of_final
FROM added
"""

_PANELS = """
, cat AS (SELECT p.category AS label, sum(f.total_amount)::DECIMAL(22,2) AS v
          FROM facts f JOIN dim_product p USING (product_id) GROUP BY p.category),
mon AS (SELECT year(order_date) AS y, month(order_date) AS m, sum(total_amount)::DECIMAL(22,2) AS v
        FROM facts GROUP BY 1, 2),
reg AS (SELECT region_name AS label, sum(total_amount)::DECIMAL(22,2) AS v FROM facts GROUP BY region_name),
prod AS (SELECT p.product_name AS label, sum(f.total_amount)::DECIMAL(22,2) AS v
         FROM facts f JOIN dim_product p USING (product_id) GROUP BY p.product_name),
seg AS (SELECT c.segment AS label, sum(f.total_amount)::DECIMAL(22,2) AS v
        FROM facts f JOIN dim_customer c USING (customer_id) GROUP BY c.segment),
qtr AS (SELECT year(order_date) AS y, quarter(order_date) AS q, sum(total_amount)::DECIMAL(22,2) AS v
        FROM facts GROUP BY 1, 2),
kpi AS (SELECT coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS total,
               count(DISTINCT (year(order_date), month(order_date))) AS months FROM facts)
"""


def _panel_union(top_n: int, with_footer: bool) -> str:
    parts = [
        "SELECT 'category' AS panel, row_number() OVER (ORDER BY v DESC, label)::INTEGER AS position, label, "
        "v::DOUBLE AS value FROM cat",
        "SELECT 'monthly', row_number() OVER (ORDER BY y, m)::INTEGER, printf('%d-%02d', y, m), v::DOUBLE FROM mon",
        "SELECT 'region', row_number() OVER (ORDER BY v DESC, label)::INTEGER, label, v::DOUBLE FROM reg",
        f"SELECT 'top_products', position, label, value FROM (SELECT row_number() OVER (ORDER BY v DESC, label)"
        f"::INTEGER AS position, label, v::DOUBLE AS value FROM prod) WHERE position <= {top_n}",
    ]
    if with_footer:
        parts += [
            "SELECT 'segment', row_number() OVER (ORDER BY v DESC, label NULLS FIRST)::INTEGER, label, v::DOUBLE "
            "FROM seg",
            "SELECT 'quarterly', row_number() OVER (ORDER BY y, q)::INTEGER, printf('%d-Q%d', y, q), v::DOUBLE FROM qtr",
            "SELECT 'kpi', 1, 'total_revenue', total::DOUBLE FROM kpi",
            "SELECT 'kpi', 2, 'avg_monthly_revenue', CASE WHEN months > 0 THEN total::DOUBLE / months END FROM kpi",
        ]
    return "\nUNION ALL ".join(parts)


DASHBOARD_DATASET = STAR_CTES + _PANELS + _panel_union(10, True)

KPI_DATASET = STAR_CTES + _PANELS + _panel_union(5, False)

CHECK_UNIQUE_KEYS = f"""
SELECT 'sales_feed' AS table_name, sale_id AS key_value, count(*)::BIGINT AS occurrences,
       count(DISTINCT (sale_id, order_date, customer_id, product_id, region, quantity, unit_price, discount))::BIGINT
         AS versions
FROM sales_feed WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) >= 2
UNION ALL
SELECT 'customer_feed', customer_id, count(*)::BIGINT,
       count(DISTINCT (customer_id, customer_name, segment, country, city))::BIGINT
FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'product_feed', product_id, count(*)::BIGINT,
       count(DISTINCT (product_id, product_name, category, subcategory, unit_price, brand))::BIGINT
FROM product_feed WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'region_sheet', k, count(*)::BIGINT, count(DISTINCT (region_name, country, continent))::BIGINT
FROM (SELECT regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') AS k, * FROM region_sheet)
WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2
"""

SALE_VERSION_CONFLICTS = STAR_CTES + """
, conflicts AS (
  SELECT sale_id,
         count(DISTINCT (sale_id, order_date, customer_id, product_id, region, quantity, unit_price, discount))::BIGINT
           AS versions,
         count(DISTINCT load_file)::BIGINT AS files, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
  FROM sales_feed GROUP BY sale_id)
SELECT c.sale_id, c.versions, c.files, c.first_arrival, c.last_arrival, f.load_file AS kept_file
FROM conflicts c LEFT JOIN facts f ON f.order_id = c.sale_id WHERE c.versions >= 2
"""

CHECK_FOREIGN_KEYS = STAR_CTES + """
SELECT 'product' AS dimension, product_id AS value, count(*)::BIGINT AS line_count FROM sales_feed
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, count(*)::BIGINT FROM sales_feed
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_feed)
GROUP BY customer_id
UNION ALL
SELECT 'region', s.region, count(*)::BIGINT FROM sales_feed s LEFT JOIN resolved r ON r.raw = s.region
WHERE r.region_name IS NULL OR r.region_name NOT IN (SELECT name FROM sheet_names)
GROUP BY s.region
"""

CHECK_RANGES = STAR_CTES + """
, q AS (SELECT q, p, try_cast(discount AS DECIMAL(4,2)) AS d FROM parsed)
SELECT 'product_price_min' AS rule,
       (SELECT count(*) FROM (SELECT unit_price FROM product_feed
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_file, record_no) = 1)
        WHERE try_cast(unit_price AS DECIMAL(18,6)) < 0)::BIGINT AS violations
UNION ALL SELECT 'quantity_min', count(*) FILTER (WHERE q <= 0)::BIGINT FROM q
UNION ALL SELECT 'price_min', count(*) FILTER (WHERE p < 0)::BIGINT FROM q
UNION ALL SELECT 'discount_range', count(*) FILTER (WHERE d < 0 OR d > 1)::BIGINT FROM q
UNION ALL SELECT 'total_min', count(*) FILTER (WHERE q * p < 0)::BIGINT FROM q
"""

BUILD_DATE_DIMENSION = STAR_CTES + """
, days AS (SELECT DISTINCT d FROM parsed WHERE d IS NOT NULL)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::BIGINT AS date_key, d AS full_date, day(d)::INTEGER AS day,
       month(d)::INTEGER AS month, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       dayname(d) AS day_of_week, isodow(d) IN (6, 7) AS is_weekend
FROM days
"""

WAREHOUSE_FULL_LOAD = STAR_CTES + f"""
SELECT 'dim_product' AS table_name, count(*)::BIGINT AS row_count FROM dim_product
UNION ALL SELECT 'dim_customer', count(*)::BIGINT FROM dim_customer
UNION ALL SELECT 'dim_region', count(*)::BIGINT FROM sheet_names
UNION ALL SELECT 'dim_date', count(DISTINCT d)::BIGINT FROM parsed
UNION ALL SELECT 'fact_sales', count(*)::BIGINT FROM facts_full
UNION ALL SELECT 'sales_rejects', count(*)::BIGINT FROM evaluated WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'monthly_sales', count(DISTINCT (year(order_date), month(order_date)))::BIGINT FROM facts_full
"""

CHECK_TYPES_LENGTHS = STAR_CTES + """
, t AS (SELECT *, try_cast(discount AS DECIMAL(18,6)) AS dd FROM parsed)
SELECT 'sales_feed' AS table_name, 'order_date' AS column_name,
       count(*) FILTER (WHERE order_date <> '' AND d IS NULL)::BIGINT AS violations FROM t
UNION ALL SELECT 'sales_feed', 'quantity', count(*) FILTER (WHERE quantity <> '' AND q IS NULL)::BIGINT FROM t
UNION ALL SELECT 'sales_feed', 'unit_price',
       count(*) FILTER (WHERE unit_price <> '' AND (p IS NULL OR abs(round_even(p, 2)) >= 100000000))::BIGINT FROM t
UNION ALL SELECT 'sales_feed', 'discount',
       count(*) FILTER (WHERE discount <> '' AND (dd IS NULL OR abs(round_even(dd, 2)) >= 100))::BIGINT FROM t
UNION ALL SELECT 'sales_feed', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 50)::BIGINT FROM t
UNION ALL SELECT 'sales_feed', 'product_id', count(*) FILTER (WHERE length(product_id) > 50)::BIGINT FROM t
UNION ALL SELECT 'customer_feed', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 50)::BIGINT FROM customer_feed
UNION ALL SELECT 'customer_feed', 'customer_name', count(*) FILTER (WHERE length(customer_name) > 200)::BIGINT
          FROM customer_feed
UNION ALL SELECT 'customer_feed', 'segment', count(*) FILTER (WHERE length(segment) > 50)::BIGINT FROM customer_feed
UNION ALL SELECT 'customer_feed', 'country', count(*) FILTER (WHERE length(country) > 100)::BIGINT FROM customer_feed
UNION ALL SELECT 'customer_feed', 'city', count(*) FILTER (WHERE length(city) > 100)::BIGINT FROM customer_feed
UNION ALL SELECT 'product_feed', 'product_id', count(*) FILTER (WHERE length(product_id) > 50)::BIGINT FROM product_feed
UNION ALL SELECT 'product_feed', 'product_name', count(*) FILTER (WHERE length(product_name) > 200)::BIGINT
          FROM product_feed
UNION ALL SELECT 'product_feed', 'category', count(*) FILTER (WHERE length(category) > 100)::BIGINT FROM product_feed
UNION ALL SELECT 'product_feed', 'subcategory', count(*) FILTER (WHERE length(subcategory) > 100)::BIGINT
          FROM product_feed
UNION ALL SELECT 'product_feed', 'unit_price',
       count(*) FILTER (WHERE unit_price <> '' AND (try_cast(unit_price AS DECIMAL(18,6)) IS NULL
         OR abs(round_even(try_cast(unit_price AS DECIMAL(18,6)), 2)) >= 100000000))::BIGINT FROM product_feed
"""

CHECK_NOT_NULL = STAR_CTES + f"""
, chosen_product AS (SELECT * FROM product_feed
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_file, record_no) = 1),
chosen_customer AS (SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_file, record_no) = 1),
named_region AS (SELECT CASE WHEN regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') <> ''
                             THEN regexp_replace(region_name, '^{_WS}+|{_WS}+$', '', 'g') END AS region_name,
                        country, continent, row_no FROM region_sheet),
chosen_region AS (SELECT * FROM named_region
    QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY row_no) = 1)
SELECT 'dim_product' AS table_name, 'product_id' AS column_name,
       count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS missing FROM chosen_product
UNION ALL SELECT 'dim_product', 'product_name', count(*) FILTER (WHERE product_name IS NULL)::BIGINT FROM chosen_product
UNION ALL SELECT 'dim_product', 'category', count(*) FILTER (WHERE category IS NULL)::BIGINT FROM chosen_product
UNION ALL SELECT 'dim_product', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL)::BIGINT FROM chosen_product
UNION ALL SELECT 'dim_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM chosen_customer
UNION ALL SELECT 'dim_customer', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL)::BIGINT
          FROM chosen_customer
UNION ALL SELECT 'dim_region', 'region_name', count(*) FILTER (WHERE region_name IS NULL)::BIGINT FROM chosen_region
UNION ALL SELECT 'dim_region', 'country', count(*) FILTER (WHERE country IS NULL)::BIGINT FROM chosen_region
UNION ALL SELECT 'dim_region', 'continent', count(*) FILTER (WHERE continent IS NULL)::BIGINT FROM chosen_region
UNION ALL SELECT 'fact_sales', 'order_id', count(*) FILTER (WHERE sale_id IS NULL OR sale_id = '')::BIGINT FROM sales_feed
UNION ALL SELECT 'fact_sales', 'order_date', count(*) FILTER (WHERE order_date IS NULL OR order_date = '')::BIGINT
          FROM sales_feed
UNION ALL SELECT 'fact_sales', 'product_id', count(*) FILTER (WHERE product_id IS NULL OR product_id = '')::BIGINT
          FROM sales_feed
UNION ALL SELECT 'fact_sales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '')::BIGINT
          FROM sales_feed
UNION ALL SELECT 'fact_sales', 'region', count(*) FILTER (WHERE region IS NULL OR region = '')::BIGINT FROM sales_feed
UNION ALL SELECT 'fact_sales', 'quantity', count(*) FILTER (WHERE quantity IS NULL OR quantity = '')::BIGINT
          FROM sales_feed
UNION ALL SELECT 'fact_sales', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL OR unit_price = '')::BIGINT
          FROM sales_feed
"""

PRICE_WATERFALL = STAR_CTES + """,
priced AS (
  SELECT f.*, coalesce(
    (SELECT arg_max(u.unit_price, (u.changed_at, u.unit_price)) FROM product_updates u
     WHERE u.product_id = f.product_id AND u.unit_price IS NOT NULL AND u.changed_at::DATE <= f.order_date),
    (SELECT round_even(try_cast(p.unit_price AS DECIMAL(18,6)), 2)::DECIMAL(10,2) FROM product_feed p
     WHERE p.product_id = f.product_id ORDER BY load_file, record_no LIMIT 1)) AS list_price,
    round(quantity * unit_price * (1 - discount), 2) AS net
  FROM facts f)
SELECT product_id, sum(quantity * list_price)::DECIMAL(22,2) AS list_amount,
       (sum(total_amount) - sum(quantity * list_price))::DECIMAL(22,2) AS price_effect, sum(total_amount)::DECIMAL(22,2) AS sold_amount,
       (sum(total_amount) - sum(net))::DECIMAL(22,2) AS discount_amount, sum(net)::DECIMAL(22,2) AS net_amount
FROM priced GROUP BY product_id
"""

SUSPICIOUS_SALES = STAR_CTES + """,
limits AS (
  SELECT product_id, (q3 + 3 * (q3 - q1))::DECIMAL(14,2) AS limit_amount FROM (
    SELECT product_id, quantile_disc(total_amount, 0.25) AS q1, quantile_disc(total_amount, 0.75) AS q3 FROM facts GROUP BY product_id))
SELECT order_id, product_id, customer_id, order_date, quantity, unit_price, total_amount, limit_amount,
       total_amount::DOUBLE / (SELECT sum(total_amount)::DOUBLE FROM facts) AS revenue_share
FROM facts JOIN limits USING (product_id) WHERE total_amount > limit_amount
"""

FACT_LIST = ("order_id, order_date, product_id, customer_id, region_name, quantity, unit_price, discount, total_amount, "
             "load_file")

APPLY_SALE_CORRECTIONS = STAR_CTES + f"""
SELECT {FACT_LIST}, revised FROM (
  SELECT *, count(DISTINCT (order_date, product_id, customer_id, region_name, quantity, unit_price, discount, total_amount))
              OVER (PARTITION BY order_id) > 1 AS revised,
         row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, load_file DESC, order_date DESC, product_id DESC,
           customer_id DESC, region_name DESC, quantity DESC, unit_price DESC, discount DESC, total_amount DESC) AS place
  FROM facts_full) WHERE place = 1
"""

CUSTOMER_HISTORY_LOAD = STAR_CTES + """,
members AS (
  SELECT customer_id, customer_name, segment, country, city FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_file, record_no) = 1),
days AS (SELECT DISTINCT customer_id, changed_at::DATE AS day FROM customer_updates SEMI JOIN members USING (customer_id)),
latest AS (
  SELECT d.customer_id, d.day, u.attribute, arg_max(u.value, (u.changed_at, u.value)) AS value
  FROM days d JOIN (
    UNPIVOT (SELECT customer_id, changed_at, customer_name, segment, country, city FROM customer_updates)
    ON customer_name, segment, country, city INTO NAME attribute VALUE value) u
    ON u.customer_id = d.customer_id AND u.changed_at::DATE <= d.day
  GROUP BY ALL),
states AS (
  SELECT customer_id, NULL::DATE AS day, customer_name, segment, country, city FROM members
  UNION ALL
  SELECT d.customer_id, d.day,
    coalesce(max(value) FILTER (attribute = 'customer_name'), any_value(m.customer_name)),
    coalesce(max(value) FILTER (attribute = 'segment'), any_value(m.segment)),
    coalesce(max(value) FILTER (attribute = 'country'), any_value(m.country)),
    coalesce(max(value) FILTER (attribute = 'city'), any_value(m.city))
  FROM days d JOIN members m USING (customer_id) LEFT JOIN latest l ON l.customer_id = d.customer_id AND l.day = d.day
  GROUP BY d.customer_id, d.day),
starts AS (
  SELECT * FROM states QUALIFY day IS NULL OR (customer_name, segment, country, city) IS DISTINCT FROM
    lag((customer_name, segment, country, city)) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST)),
dated AS (
  SELECT *, row_number() OVER w AS version, lead(day) OVER w AS until FROM starts
  WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST))
SELECT v.customer_id, v.version::INTEGER AS version, v.day AS valid_from, v.until AS valid_to, v.customer_name, v.segment,
       v.country, v.city, count(f.order_id) AS fact_count, coalesce(sum(f.total_amount), 0)::DECIMAL(22,2) AS revenue
FROM dated v LEFT JOIN facts f ON f.customer_id = v.customer_id
  AND (v.day IS NULL OR f.order_date >= v.day) AND (v.until IS NULL OR f.order_date < v.until)
GROUP BY ALL
"""


def _over(sales: str) -> str:
    """The shared definitions over an altered sales feed."""
    return STAR_CTES.replace("WITH base_alias", f"WITH sales_feed AS ({sales}), base_alias", 1)


REPLAY_REJECTED_SALES = f"""
WITH before AS ({STAR_CTES} SELECT order_id FROM facts), after AS ({_over(
    "SELECT * REPLACE (CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN strftime(try_strptime(order_date, '%d/%m/%Y'), '%Y-%m-%d') ELSE order_date END AS order_date) FROM main.sales_feed")}
  SELECT * FROM facts)
SELECT {FACT_LIST} FROM after WHERE order_id NOT IN (SELECT order_id FROM before)
"""

WITHDRAW_SALES_FILES = f"""
WITH before AS ({STAR_CTES} SELECT order_id, load_file FROM facts),
withdrawn AS (SELECT DISTINCT load_file FROM sales_feed WHERE arrived_at::DATE BETWEEN '2025-03-01' AND '2025-03-31'),
after AS ({_over("SELECT * FROM main.sales_feed WHERE load_file NOT IN (SELECT load_file FROM main.sales_feed "
                 "WHERE arrived_at::DATE BETWEEN '2025-03-01' AND '2025-03-31')")}
  SELECT * FROM facts)
SELECT {FACT_LIST}, order_id IN (SELECT order_id FROM before WHERE load_file IN (SELECT load_file FROM withdrawn)) AS restored
FROM after
"""

REALIGN_SALES_REGIONS = f"""
WITH before AS ({STAR_CTES} SELECT order_id, region_name AS old_region FROM facts),
after AS ({_over(f"""SELECT * REPLACE (CASE lower(regexp_replace(region, '^{_WS}+|{_WS}+$', '', 'g'))
    WHEN 'southern europe' THEN 'Europe West' WHEN 'southeast asia' THEN 'Asia Pacific' WHEN 'apac' THEN 'Asia Pacific'
    WHEN 'latam' THEN 'South America' WHEN 'nord-amerika' THEN 'North America' WHEN 'scandinavia' THEN 'Nordics'
    ELSE region END AS region) FROM main.sales_feed""")}
  SELECT * FROM facts)
SELECT {FACT_LIST}, old_region FROM after LEFT JOIN before USING (order_id)
"""


SQL_BY_JOB = {
    "load_unknown_members": LOAD_UNKNOWN_MEMBERS,
    "active_customer_balance": ACTIVE_CUSTOMER_BALANCE,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "monthly_sales_trend": MONTHLY_SALES_TREND,
    "sales_by_region": SALES_BY_REGION,
    "customer_segments": CUSTOMER_SEGMENTS,
    "quarterly_performance": QUARTERLY_PERFORMANCE,
    "revenue_kpis": REVENUE_KPIS,
    "top_products": TOP_PRODUCTS,
    "top_customers": TOP_CUSTOMERS,
    "sales_summary_view": SALES_SUMMARY_VIEW,
    "monthly_sales_summary": MONTHLY_SALES_SUMMARY,
    "warehouse_incremental_load": WAREHOUSE_INCREMENTAL_LOAD,
    "apply_sale_corrections": APPLY_SALE_CORRECTIONS,
    "customer_history_load": CUSTOMER_HISTORY_LOAD,
    "replay_rejected_sales": REPLAY_REJECTED_SALES,
    "withdraw_sales_files": WITHDRAW_SALES_FILES,
    "realign_sales_regions": REALIGN_SALES_REGIONS,
    "load_fact_sales": LOAD_FACT_SALES,
    "split_rejected_sales": SPLIT_REJECTED_SALES,
    "load_audit_counts": LOAD_AUDIT_COUNTS,
    "normalize_region_labels": NORMALIZE_REGION_LABELS,
    "net_sales_amount": NET_SALES_AMOUNT,
    "load_reconciliation": LOAD_RECONCILIATION,
    "source_row_counts": SOURCE_ROW_COUNTS,
    "customers_per_segment": CUSTOMERS_PER_SEGMENT,
    "products_per_category": PRODUCTS_PER_CATEGORY,
    "distinct_source_values": DISTINCT_SOURCE_VALUES,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE,
    "net_revenue_kpis": NET_REVENUE_KPIS,
    "customer_region_lookup": CUSTOMER_REGION_LOOKUP,
    "load_dim_product": LOAD_DIM_PRODUCT,
    "load_dim_customer": LOAD_DIM_CUSTOMER,
    "load_dim_region": LOAD_DIM_REGION,
    "star_join_view": STAR_JOIN_VIEW,
    "region_revenue_share": REGION_REVENUE_SHARE,
    "segment_revenue_share": SEGMENT_REVENUE_SHARE,
    "sales_by_continent": SALES_BY_CONTINENT,
    "weekday_sales_profile": WEEKDAY_SALES_PROFILE,
    "dashboard_dataset": DASHBOARD_DATASET,
    "kpi_dataset": KPI_DATASET,
    "check_unique_keys": CHECK_UNIQUE_KEYS,
    "sale_version_conflicts": SALE_VERSION_CONFLICTS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_ranges": CHECK_RANGES,
    "build_date_dimension": BUILD_DATE_DIMENSION,
    "warehouse_full_load": WAREHOUSE_FULL_LOAD,
    "check_types_lengths": CHECK_TYPES_LENGTHS,
    "check_not_null": CHECK_NOT_NULL,
}
