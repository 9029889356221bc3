"""Reference SQL (DuckDB dialect) stating what each sales query returns.

Each constant is a complete query over the raw table ``invoice_lines``; the tests run
them on DuckDB and compare with the Spark jobs. ``SILVER_LINES_SQL`` is the silver
cleaning every other statement starts from.
"""

SILVER_LINES_SQL = r"""
WITH parsed AS (
  SELECT invoice_no, stock_code, description, quantity,
         try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts,
         unit_price, customer_id, country
  FROM invoice_lines
), distinct_lines AS (
  SELECT DISTINCT * FROM parsed
)
SELECT invoice_no, stock_code,
       upper(regexp_replace(coalesce(description, 'NO DESCRIPTION'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))
         AS description,
       quantity, invoice_ts, unit_price,
       coalesce(customer_id, 0) AS customer_id,
       regexp_replace(country, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS country,
       coalesce(quantity < 0, false) AS is_return,
       CAST(quantity * unit_price AS DECIMAL(38, 3)) AS amount
FROM distinct_lines
WHERE unit_price >= 0
"""


def _on_silver(body: str) -> str:
    text = body.strip()
    if text.upper().startswith("WITH "):
        return f"WITH silver AS ({SILVER_LINES_SQL}),\n{text[5:]}"
    return f"WITH silver AS ({SILVER_LINES_SQL})\n{text}"


def _ha(x: str) -> str:
    """Round half away from zero to two places."""
    return f"CAST(round(CAST({x} AS DECIMAL(38, 7)), 2) AS DOUBLE)"


def _he(x: str) -> str:
    """Round half to even to two places."""
    return f"(round_even(({x}) * 100, 0) / 100)"


DAILY_METRICS_BODY = f"""
SELECT CAST(invoice_ts AS DATE) AS day, count(DISTINCT invoice_no) AS orders,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS revenue, count(DISTINCT customer_id) AS customers,
       {_he("coalesce(CAST(sum(amount) AS DOUBLE), 0) / count(DISTINCT invoice_no)")} AS avg_ticket
FROM silver WHERE invoice_ts IS NOT NULL GROUP BY 1
"""
DAILY_METRICS_SQL = _on_silver(DAILY_METRICS_BODY)

MONTHLY_METRICS_BODY = f"""
SELECT strftime(invoice_ts, '%Y-%m') AS year_month, count(DISTINCT invoice_no) AS orders,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS revenue, count(DISTINCT customer_id) AS customers,
       {_he("coalesce(CAST(sum(amount) AS DOUBLE), 0) / count(DISTINCT invoice_no)")} AS avg_ticket
FROM silver WHERE invoice_ts IS NOT NULL GROUP BY 1
"""
MONTHLY_METRICS_SQL = _on_silver(MONTHLY_METRICS_BODY)

COUNTRY_METRICS_BODY = """
SELECT country, count(DISTINCT invoice_no) AS orders, coalesce(CAST(sum(amount) AS DOUBLE), 0) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM silver WHERE country IS NOT NULL GROUP BY 1
"""
COUNTRY_METRICS_SQL = _on_silver(COUNTRY_METRICS_BODY)

PRODUCT_METRICS_BODY = """
SELECT stock_code, description, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS revenue, count(DISTINCT invoice_no) AS orders
FROM silver WHERE stock_code IS NOT NULL GROUP BY 1, 2
"""
PRODUCT_METRICS_SQL = _on_silver(PRODUCT_METRICS_BODY)

RETURN_METRICS_BODY = """
SELECT stock_code, description, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS returned_quantity,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS returned_amount, count(DISTINCT invoice_no) AS returns
FROM silver WHERE is_return AND stock_code IS NOT NULL GROUP BY 1, 2
"""
RETURN_METRICS_SQL = _on_silver(RETURN_METRICS_BODY)

CUSTOMER_METRICS_BODY = """
SELECT customer_id, max(invoice_ts) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS monetary,
       CAST(floor((epoch((SELECT max(invoice_ts) FROM silver)) - epoch(max(invoice_ts))) / 86400) AS BIGINT)
         AS recency_days
FROM silver GROUP BY 1
"""
CUSTOMER_METRICS_SQL = _on_silver(CUSTOMER_METRICS_BODY)

DIM_CUSTOMER_SQL = _on_silver("""
SELECT customer_id, arg_min_null(country, (invoice_ts IS NULL, invoice_ts, invoice_no, country IS NULL, country))
         AS country
FROM silver GROUP BY 1
""")

DIM_PRODUCT_SQL = _on_silver("""
SELECT stock_code,
       arg_min_null(description, (invoice_ts IS NULL, invoice_ts, invoice_no, description, unit_price)) AS description,
       arg_min_null(unit_price, (invoice_ts IS NULL, invoice_ts, invoice_no, description, unit_price)) AS unit_price
FROM silver WHERE stock_code IS NOT NULL GROUP BY 1
""")

CLEANING_AUDIT_SQL = """
WITH parsed AS (
  SELECT DISTINCT invoice_no, stock_code, description, quantity,
         try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts, unit_price, customer_id, country
  FROM invoice_lines)
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows, count(*) AS after_dedup,
       count(*) FILTER (WHERE unit_price >= 0) AS silver_rows
FROM parsed
"""

SALES_OVERVIEW_SQL = _on_silver(f"""
SELECT CASE WHEN count(*) > 0 THEN count(DISTINCT customer_id) END AS customers,
       CASE WHEN count(*) > 0 THEN count(DISTINCT invoice_no) END AS orders,
       {_ha("CAST(sum(amount) AS DOUBLE)")} AS revenue,
       {_ha("CAST(avg(amount) AS DOUBLE)")} AS avg_line_amount
FROM silver WHERE NOT is_return
""")

TOP_PRODUCTS_SQL = _on_silver(f"""
SELECT stock_code, description, {_ha("revenue")} AS revenue, quantity
FROM ({PRODUCT_METRICS_BODY}) ORDER BY 3 DESC, 1, 2 LIMIT 10
""")

TOP_COUNTRIES_SQL = _on_silver(f"""
SELECT country, {_ha("revenue")} AS revenue, orders, customers
FROM ({COUNTRY_METRICS_BODY}) ORDER BY 2 DESC, 1 LIMIT 10
""")

MONTHLY_SALES_SQL = _on_silver(f"""
SELECT year_month, {_ha("revenue")} AS revenue, orders, customers FROM ({MONTHLY_METRICS_BODY}) ORDER BY 1
""")

RETURNS_SUMMARY_SQL = _on_silver(f"""
WITH t AS (
  SELECT CAST(sum(amount) FILTER (WHERE NOT is_return) AS DOUBLE) AS gross,
         abs(coalesce(CAST(sum(amount) FILTER (WHERE is_return) AS DOUBLE), 0)) AS returned
  FROM silver)
SELECT {_ha("gross")} AS gross_sales, {_ha("returned")} AS returned_value,
       {_ha("CASE WHEN gross = 0 THEN NULL ELSE 100 * returned / gross END")} AS return_rate_pct
FROM t
""")

TOP_RETURNED_PRODUCTS_SQL = _on_silver(f"""
SELECT stock_code, description, {_ha("abs(returned_amount)")} AS returned_amount,
       abs(returned_quantity) AS returned_quantity
FROM ({RETURN_METRICS_BODY}) ORDER BY 3 DESC, 1, 2 LIMIT 10
""")

WEEKDAY_SALES_SQL = _on_silver(f"""
SELECT CAST(dayofweek(invoice_ts) AS INTEGER) AS weekday_no,
       ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dayofweek(invoice_ts) + 1]
         AS weekday,
       count(DISTINCT invoice_no) AS orders, {_ha("CAST(sum(amount) AS DOUBLE)")} AS revenue
FROM silver WHERE NOT is_return AND invoice_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1
""")

MONTHLY_GROWTH_SQL = _on_silver(f"""
WITH m AS ({MONTHLY_METRICS_BODY}),
g AS (SELECT year_month, revenue, lag(revenue) OVER (ORDER BY year_month) AS prev FROM m)
SELECT year_month, {_ha("revenue")} AS revenue,
       {_ha("CASE WHEN prev = 0 THEN NULL ELSE 100 * (revenue - prev) / prev END")} AS growth_pct
FROM g ORDER BY 1
""")

LATEST_DAILY_METRICS_SQL = _on_silver(f"SELECT * FROM ({DAILY_METRICS_BODY}) ORDER BY day DESC LIMIT 5")

COUNTRY_MONTHLY_METRICS_BODY = """
SELECT country, strftime(invoice_ts, '%Y-%m') AS year_month, count(DISTINCT invoice_no) AS orders,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS revenue, count(DISTINCT customer_id) AS customers
FROM silver WHERE country IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2
"""
COUNTRY_MONTHLY_METRICS_SQL = _on_silver(COUNTRY_MONTHLY_METRICS_BODY)

COUNTRY_MONTHLY_GROWTH_SQL = _on_silver(f"""
WITH g AS (SELECT country, year_month, revenue,
                  lag(revenue) OVER (PARTITION BY country ORDER BY year_month) AS prev
           FROM ({COUNTRY_MONTHLY_METRICS_BODY}))
SELECT country, year_month, revenue,
       CASE WHEN prev = 0 THEN NULL ELSE 100 * (revenue - prev) / prev END AS growth_pct
FROM g
""")

PRODUCT_RETURN_RATE_SQL = _on_silver("""
WITH t AS (
  SELECT stock_code, description,
         CAST(coalesce(sum(quantity) FILTER (WHERE NOT is_return), 0) AS BIGINT) AS sold_quantity,
         CAST(abs(coalesce(sum(quantity) FILTER (WHERE is_return), 0)) AS BIGINT) AS returned_quantity
  FROM silver WHERE stock_code IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sold_quantity > 0 THEN returned_quantity / sold_quantity END AS return_rate FROM t
""")

CUSTOMER_COHORT_RETENTION_SQL = _on_silver("""
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_ts) AS month
                FROM silver WHERE invoice_ts IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT strftime(f.cohort_month, '%Y-%m') AS cohort,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN first f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2
""")

INVOICE_SUMMARY_SQL = _on_silver("""
SELECT invoice_no, min(customer_id) AS customer_id, min(country) AS country, min(invoice_ts) AS invoice_ts,
       count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS amount, bool_or(is_return) AS is_return
FROM silver GROUP BY 1
""")

CUSTOMER_MONTHLY_SPEND_SQL = _on_silver("""
SELECT customer_id, strftime(invoice_ts, '%Y-%m') AS year_month, count(DISTINCT invoice_no) AS orders,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS spend
FROM silver WHERE invoice_ts IS NOT NULL GROUP BY 1, 2
""")

PRODUCT_CODE_CONFLICTS_SQL = _on_silver("""
SELECT stock_code, count(DISTINCT description) AS descriptions, count(DISTINCT unit_price) AS prices,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM silver WHERE stock_code IS NOT NULL GROUP BY 1
HAVING count(DISTINCT description) >= 2 OR count(DISTINCT unit_price) >= 2
""")

CUSTOMER_MULTI_COUNTRY_SQL = _on_silver("""
WITH dim AS (
  SELECT customer_id, arg_min_null(country, (invoice_ts IS NULL, invoice_ts, invoice_no, country IS NULL, country))
           AS first_country
  FROM silver GROUP BY 1)
SELECT s.customer_id, count(DISTINCT s.country) AS countries, any_value(d.first_country) AS first_country,
       count(*) AS lines
FROM silver s JOIN dim d USING (customer_id) GROUP BY 1 HAVING count(DISTINCT s.country) >= 2
""")

LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (SELECT CAST(landed_at AS DATE) AS landing_date,
                  try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts, landed_at FROM invoice_lines)
SELECT landing_date, count(*) AS lines, count(*) FILTER (WHERE invoice_ts IS NULL) AS unparsed,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(invoice_ts) > CAST(48 AS BIGINT) * 3600 * 1000000) AS late_lines,
       max((epoch_us(landed_at) - epoch_us(invoice_ts)) / 3600000000.0) AS max_delay_hours
FROM t GROUP BY 1
"""

RESENT_LINE_REPORT_SQL = """
WITH r AS (
  SELECT source_file,
         row_number() OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                                         customer_id, country ORDER BY landed_at, source_file) AS rn
  FROM invoice_lines)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE rn > 1) AS repeated_lines FROM r GROUP BY 1
"""

NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(invoice_no) AS invoice_no, count(*) - count(stock_code) AS stock_code,
                count(*) - count(description) AS description, count(*) - count(quantity) AS quantity,
                count(*) - count(invoice_date) AS invoice_date, count(*) - count(unit_price) AS unit_price,
                count(*) - count(customer_id) AS customer_id, count(*) - count(country) AS country,
                count(*) - count(source_file) AS source_file, count(*) - count(landed_at) AS landed_at
         FROM invoice_lines)
ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""

OVERALL_COMPLETENESS_SQL = """
WITH t AS (SELECT count(*) * 10 AS cells,
                  count(invoice_no) + count(stock_code) + count(description) + count(quantity)
                  + count(invoice_date) + count(unit_price) + count(customer_id) + count(country)
                  + count(source_file) + count(landed_at) AS filled_cells
           FROM invoice_lines)
SELECT cells, filled_cells, CASE WHEN cells > 0 THEN 100.0 * filled_cells / cells END AS completeness_pct FROM t
"""

UNIQUENESS_REPORT_SQL = """
WITH t AS (SELECT (SELECT count(*) FROM invoice_lines) AS rows,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS d)
SELECT rows, rows - d AS duplicates, CASE WHEN rows > 0 THEN 100.0 * d / rows END AS unique_pct FROM t
"""

NUMERIC_SUMMARY_SQL = _on_silver("""
SELECT 'quantity' AS column_name, min(quantity)::DOUBLE AS min, max(quantity)::DOUBLE AS max,
       avg(quantity::DOUBLE) AS mean FROM silver
UNION ALL
SELECT 'unit_price', min(unit_price)::DOUBLE, max(unit_price)::DOUBLE, avg(unit_price::DOUBLE) FROM silver
UNION ALL
SELECT 'amount', min(amount)::DOUBLE, max(amount)::DOUBLE, avg(amount::DOUBLE) FROM silver
""")

_GRADE = """CASE WHEN score IS NULL THEN NULL WHEN score >= 95 THEN 'excellent' WHEN score >= 90 THEN 'very good'
            WHEN score >= 80 THEN 'good' WHEN score >= 70 THEN 'fair' ELSE 'needs improvement' END"""

RAW_QUALITY_SCORE_SQL = f"""
WITH t AS (
  SELECT CASE WHEN count(*) > 0 THEN 100.0 * (count(invoice_no) + count(stock_code) + count(description)
              + count(quantity) + count(invoice_date) + count(unit_price) + count(customer_id) + count(country)
              + count(source_file) + count(landed_at)) / (count(*) * 10) END AS completeness_pct,
         CASE WHEN count(*) > 0 THEN 100.0 * (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines))
              / count(*) END AS uniqueness_pct
  FROM invoice_lines),
s AS (SELECT *, (completeness_pct + uniqueness_pct) / 2 AS score FROM t)
SELECT completeness_pct, uniqueness_pct, score, {_GRADE} AS grade FROM s
"""

APPROX_DAILY_CUSTOMERS_EXACT_SQL = _on_silver("""
SELECT CAST(invoice_ts AS DATE) AS day, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM silver WHERE invoice_ts IS NOT NULL GROUP BY 1
""")


# Quantile fractions the adaptive score reads, in this order (1-based positions in SQL
# lists): 0, 1/5, 1/4, 1/3, 2/5, 1/2, 3/5, 2/3, 3/4, 4/5, 1.
ADAPTIVE_FRACTIONS_SQL = "[0.0, 0.2, 0.25, 1.0/3, 0.4, 0.5, 0.6, 2.0/3, 0.75, 0.8, 1.0]"


def adaptive_plan_sql(qs: str) -> tuple[str, str]:
    """SQL for (edges, number of labels) of the adaptive score, from the quantile list ``qs``."""
    def q(i: int) -> str:
        return f"{qs}[{i}]"

    quint = f"[{q(1)}, {q(2)}, {q(5)}, {q(7)}, {q(10)}, {q(11)}]"
    cands = {4: f"[{q(1)}, {q(3)}, {q(6)}, {q(9)}, {q(11)}]", 3: f"[{q(1)}, {q(4)}, {q(8)}, {q(11)}]",
             2: f"[{q(1)}, {q(6)}, {q(11)}]", 1: f"[{q(1)}, {q(11)}]"}
    equal = "[" + ", ".join(f"{q(1)} + {i} * ({q(11)} - {q(1)}) / 5" for i in range(6)) + "]"
    k = f"(len(list_distinct({quint})) - 1)"
    edges = f"CASE WHEN {k} = 5 THEN {quint}"
    nlab = f"CASE WHEN {k} = 5 THEN 5"
    for kk, cand in cands.items():
        ok = f"len(list_distinct({cand})) = {kk + 1}"
        edges += f" WHEN {k} = {kk} AND {ok} THEN {cand} WHEN {k} = {kk} THEN {equal}"
        nlab += f" WHEN {k} = {kk} AND {ok} THEN {kk} WHEN {k} = {kk} THEN 5"
    return edges + " END", nlab + " END"


def adaptive_score_sql(value: str, edges: str, nlab: str, labels: str) -> str:
    """SQL for the score of ``value`` given columns holding the edges and label count."""
    interior = f"list_slice(list_sort(list_distinct({edges})), 2, len(list_distinct({edges})) - 1)"
    idx = f"(1 + len(list_filter({interior}, lambda e: e < {value})))"
    return (f"CASE WHEN {value} IS NULL OR {edges} IS NULL THEN NULL "
            f"ELSE CAST({labels}[least({idx}, {nlab})] AS INTEGER) END")


def _quantile_list(col: str) -> str:
    return f"list_transform(quantile_cont({col}::DOUBLE, {ADAPTIVE_FRACTIONS_SQL}), lambda v: round(v, 6))"


def _plan_columns(name: str) -> str:
    edges, nlab = adaptive_plan_sql(f"{name}_q")
    return f"{edges} AS {name}_edges, {nlab} AS {name}_n"


CUSTOMER_RFM_SQL = _on_silver(f"""
WITH c AS ({CUSTOMER_METRICS_BODY}),
q AS (SELECT {_quantile_list("recency_days")} AS r_q, {_quantile_list("frequency")} AS f_q,
             {_quantile_list("monetary")} AS m_q FROM c),
p AS (SELECT {_plan_columns("r")}, {_plan_columns("f")}, {_plan_columns("m")} FROM q),
s AS (
  SELECT c.customer_id, c.last_purchase, c.frequency, c.monetary, c.recency_days,
    {adaptive_score_sql("recency_days", "r_edges", "r_n", "[5, 4, 3, 2, 1]")} AS r_score,
    {adaptive_score_sql("frequency", "f_edges", "f_n", "[1, 2, 3, 4, 5]")} AS f_score,
    {adaptive_score_sql("monetary", "m_edges", "m_n", "[1, 2, 3, 4, 5]")} AS m_score
  FROM c, p)
SELECT *, CAST(coalesce(r_score, 0) + coalesce(f_score, 0) + coalesce(m_score, 0) AS DOUBLE) AS rfm_score FROM s
""")


_SEGMENT = """CASE WHEN rfm_score >= 10 THEN 'VIP' WHEN rfm_score >= 7 THEN 'high value'
                   WHEN rfm_score >= 5 THEN 'medium' ELSE 'low value' END"""

TOP_CUSTOMERS_SQL = f"""
WITH rfm AS ({CUSTOMER_RFM_SQL})
SELECT customer_id, {_ha("monetary")} AS monetary, frequency, recency_days FROM rfm ORDER BY 2 DESC, 1 LIMIT 10
"""

RFM_SEGMENTS_SQL = f"""
WITH rfm AS ({CUSTOMER_RFM_SQL})
SELECT {_SEGMENT} AS segment, count(*) AS customers, {_ha("sum(monetary::DECIMAL(38, 3))::DOUBLE")} AS revenue,
       {_ha("avg(monetary::DECIMAL(38, 3))::DOUBLE")} AS avg_monetary
FROM rfm GROUP BY 1
"""

RFM_SEGMENTS_BY_COUNTRY_SQL = f"""
WITH rfm AS ({CUSTOMER_RFM_SQL}),
dim AS ({DIM_CUSTOMER_SQL})
SELECT d.country, {_SEGMENT} AS segment, count(*) AS customers, sum(monetary::DECIMAL(38, 3))::DOUBLE AS revenue
FROM rfm LEFT JOIN dim d USING (customer_id) GROUP BY 1, 2
"""

COLUMN_COMPLETENESS_SQL = _on_silver("""
WITH t AS (SELECT count(*) AS n, count(invoice_no) AS invoice_no, count(stock_code) AS stock_code,
                  count(description) AS description, count(quantity) AS quantity, count(invoice_ts) AS invoice_ts,
                  count(unit_price) AS unit_price, count(customer_id) AS customer_id, count(country) AS country,
                  count(is_return) AS is_return, count(amount) AS amount, count(*) AS processed_at FROM silver),
u AS (UNPIVOT t ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE filled)
SELECT column_name, CASE WHEN n > 0 THEN 100.0 * filled / n END AS filled_pct,
       CASE WHEN n > 0 THEN 100.0 * filled / n >= 95 END AS meets_target
FROM u
""")

SALES_QUALITY_REPORT_SQL = _on_silver("""
WITH t AS (
  SELECT count(*) AS rows,
         count(invoice_no) + count(stock_code) + count(description) + count(quantity) + count(invoice_ts)
         + count(unit_price) + count(customer_id) + count(country) + count(is_return) + count(amount)
         + count(*) AS filled,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM silver)) AS distinct_rows
  FROM silver),
s AS (
  SELECT rows, CAST(11 AS INTEGER) AS columns,
         CASE WHEN rows > 0 THEN 100.0 * filled / (rows * 11) END AS completeness_pct,
         rows - distinct_rows AS duplicates,
         CASE WHEN rows > 0 THEN 100.0 * distinct_rows / rows END AS uniqueness_pct
  FROM t)
SELECT *, (completeness_pct + uniqueness_pct) / 2 AS score,
       CASE WHEN (completeness_pct + uniqueness_pct) / 2 IS NULL THEN NULL
            WHEN (completeness_pct + uniqueness_pct) / 2 >= 95 THEN 'excellent'
            WHEN (completeness_pct + uniqueness_pct) / 2 >= 90 THEN 'very good'
            WHEN (completeness_pct + uniqueness_pct) / 2 >= 80 THEN 'good'
            WHEN (completeness_pct + uniqueness_pct) / 2 >= 70 THEN 'fair' ELSE 'needs improvement' END AS grade
FROM s
""")


REPEAT_PURCHASE_RATE_SQL = _on_silver("""
WITH purchases AS (
  SELECT customer_id, invoice_no, min(invoice_ts) AS bought FROM silver
  WHERE NOT is_return AND invoice_ts IS NOT NULL GROUP BY ALL
), firsts AS (
  SELECT customer_id, strftime(bought, '%Y-%m') AS year_month, min(bought) AS first FROM purchases GROUP BY ALL
), flagged AS (
  SELECT year_month, EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = f.customer_id AND p.bought > f.first
                             AND p.bought <= f.first + INTERVAL 2160 HOUR) AS again FROM firsts f
)
SELECT year_month, count(*) AS customers, count(*) FILTER (again) AS repeat_customers,
       count(*) FILTER (again) / count(*) AS repeat_rate FROM flagged GROUP BY 1
""")

BASKET_SIZE_DISTRIBUTION_SQL = _on_silver("""
WITH baskets AS (
  SELECT invoice_no, count(*) AS lines, coalesce(sum(quantity), 0) AS units FROM silver WHERE NOT is_return GROUP BY 1
)
SELECT CASE WHEN lines >= 101 THEN 101 WHEN lines >= 51 THEN 51 WHEN lines >= 21 THEN 21 WHEN lines >= 11 THEN 11
            WHEN lines >= 6 THEN 6 WHEN lines >= 2 THEN 2 ELSE 1 END AS lines_from,
       CASE WHEN units >= 10000 THEN 10000 WHEN units >= 5000 THEN 5000 WHEN units >= 1000 THEN 1000
            WHEN units >= 500 THEN 500 WHEN units >= 100 THEN 100 WHEN units >= 50 THEN 50 WHEN units >= 10 THEN 10
            ELSE 0 END AS units_from, count(*) AS invoices
FROM baskets GROUP BY ALL
""")

PRICE_HISTORY_SQL = _on_silver("""
SELECT stock_code, unit_price, CAST(min(invoice_ts) AS DATE) AS first_day, CAST(max(invoice_ts) AS DATE) AS last_day
FROM silver WHERE NOT is_return AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY ALL
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _on_silver("""
WITH baskets AS (SELECT DISTINCT invoice_no, stock_code FROM silver WHERE NOT is_return AND stock_code IS NOT NULL),
totals AS (SELECT count(DISTINCT invoice_no) AS n FROM baskets),
codes AS (SELECT stock_code, count(*) AS k FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS invoices
  FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL
)
SELECT code_a, code_b, invoices, invoices / n AS support, invoices / a.k AS confidence_ab, invoices / b.k AS confidence_ba,
       (invoices / n) / ((a.k / n) * (b.k / n)) AS lift
FROM pairs CROSS JOIN totals JOIN codes a ON a.stock_code = code_a JOIN codes b ON b.stock_code = code_b
WHERE 1000 * invoices >= n
""")

RETURN_ORIGINS_SQL = _on_silver("""
WITH sold AS (
  SELECT customer_id, stock_code, invoice_ts, max(invoice_no) AS invoice_no FROM silver
  WHERE NOT is_return AND quantity > 0 AND customer_id <> 0 GROUP BY ALL
)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, r.invoice_ts AS return_ts, s.invoice_no AS sale_invoice_no,
       s.invoice_ts AS sale_ts, CAST(floor(date_diff('second', s.invoice_ts, r.invoice_ts) / 86400) AS BIGINT) AS days_kept
FROM (SELECT * FROM silver WHERE is_return) r
ASOF LEFT JOIN sold s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.invoice_ts > s.invoice_ts
""")

PRODUCT_RECOMMENDATIONS_SQL = _on_silver("""
WITH sold AS (
  SELECT customer_id, stock_code, invoice_ts, invoice_no, coalesce(country, '') AS market FROM silver
  WHERE NOT is_return AND invoice_ts IS NOT NULL AND stock_code IS NOT NULL),
past AS (SELECT * FROM sold WHERE invoice_ts <= (SELECT max(invoice_ts) FROM sold) - INTERVAL 2160 HOUR),
bought AS (SELECT DISTINCT customer_id, stock_code FROM past),
homes AS (
  SELECT customer_id, market FROM past WHERE customer_id <> 0
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no, market) = 1),
codes AS (SELECT stock_code, count(*) FILTER (customer_id <> 0) AS buyers FROM bought GROUP BY 1),
local AS (SELECT market, stock_code, count(*) AS local_buyers FROM bought JOIN homes USING (customer_id) GROUP BY ALL)
SELECT h.customer_id, CAST(row_number() OVER (PARTITION BY h.customer_id ORDER BY
         coalesce(l.local_buyers, 0) * (SELECT count(*) FROM homes) + 200 * c.buyers DESC, c.stock_code) AS INTEGER) AS rank,
       c.stock_code
FROM homes h CROSS JOIN codes c
LEFT JOIN local l ON l.market = h.market AND l.stock_code = c.stock_code
ANTI JOIN bought b ON b.customer_id = h.customer_id AND b.stock_code = c.stock_code
QUALIFY rank <= 10
""")

RFM_SEGMENT_MIGRATION_SQL = _on_silver(f"""
WITH months AS (
  SELECT strftime(invoice_ts, '%Y-%m') AS year_month, max(invoice_ts) AS latest FROM silver
  WHERE invoice_ts IS NOT NULL GROUP BY 1),
c AS (
  SELECT year_month, customer_id, floor(date_diff('second', max(invoice_ts), latest) / 86400) AS recency_days,
         count(DISTINCT invoice_no) AS frequency, coalesce(CAST(sum(amount) AS DOUBLE), 0) AS monetary
  FROM months JOIN silver ON strftime(invoice_ts, '%Y-%m') <= year_month GROUP BY year_month, latest, customer_id),
q AS (SELECT year_month, {_quantile_list("recency_days")} AS r_q, {_quantile_list("frequency")} AS f_q,
             {_quantile_list("monetary")} AS m_q FROM c GROUP BY 1),
p AS (SELECT year_month, {_plan_columns("r")}, {_plan_columns("f")}, {_plan_columns("m")} FROM q),
s AS (
  SELECT c.year_month, customer_id,
    coalesce({adaptive_score_sql("recency_days", "r_edges", "r_n", "[5, 4, 3, 2, 1]")}, 0)
    + coalesce({adaptive_score_sql("frequency", "f_edges", "f_n", "[1, 2, 3, 4, 5]")}, 0)
    + coalesce({adaptive_score_sql("monetary", "m_edges", "m_n", "[1, 2, 3, 4, 5]")}, 0) AS rfm_score
  FROM c JOIN p ON c.year_month = p.year_month),
g AS (SELECT year_month, customer_id, {_SEGMENT} AS to_segment FROM s),
m AS (SELECT *, coalesce(lag(to_segment) OVER (PARTITION BY customer_id ORDER BY year_month), 'new') AS from_segment FROM g)
SELECT year_month, from_segment, to_segment, count(*) AS customers FROM m GROUP BY ALL
""")

# Metrics of each landing date against those of the 28 days before it.
FEED_HEALTH_REPORT_SQL = """
WITH days AS (
    SELECT CAST(landed_at AS DATE) AS landing_date, CAST(count(*) AS DOUBLE) AS lines,
        count(*) FILTER (invoice_no IS NULL) / count(*) AS null_invoice_no,
        count(*) FILTER (stock_code IS NULL) / count(*) AS null_stock_code,
        count(*) FILTER (description IS NULL) / count(*) AS null_description,
        count(*) FILTER (quantity IS NULL) / count(*) AS null_quantity,
        count(*) FILTER (invoice_date IS NULL) / count(*) AS null_invoice_date,
        count(*) FILTER (unit_price IS NULL) / count(*) AS null_unit_price,
        count(*) FILTER (customer_id IS NULL) / count(*) AS null_customer_id,
        count(*) FILTER (country IS NULL) / count(*) AS null_country,
        CAST(avg(quantity) AS DOUBLE) AS mean_quantity, CAST(avg(unit_price) AS DOUBLE) AS mean_unit_price
    FROM invoice_lines GROUP BY 1
), metrics AS (
    SELECT * FROM days UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE landing_date)))
),
compared AS (
    SELECT *, avg(value) OVER w AS usual, min(value) OVER w AS lowest, max(value) OVER w AS highest
    FROM metrics
    WINDOW w AS (PARTITION BY metric ORDER BY landing_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT landing_date, metric, value, usual, lowest, highest,
    value < lowest - 0.000001 OR value > highest + 0.000001 AS unusual
FROM compared
"""

REVENUE_RESTATEMENT_SQL = """
WITH lines AS (
  SELECT try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts,
         CAST(quantity * unit_price AS DECIMAL(38, 3)) AS amount, min(landed_at) AS landed_at
  FROM invoice_lines WHERE unit_price >= 0
  GROUP BY invoice_no, stock_code, description, quantity, 1, unit_price, customer_id, country),
months AS (
  SELECT strftime(invoice_ts, '%Y-%m') AS year_month,
         coalesce(CAST(sum(amount) FILTER (WHERE landed_at < date_trunc('month', invoice_ts) + INTERVAL 1 MONTH) AS DOUBLE), 0)
           AS revenue_at_close,
         coalesce(CAST(sum(amount) AS DOUBLE), 0) AS revenue,
         count(*) FILTER (WHERE landed_at >= date_trunc('month', invoice_ts) + INTERVAL 1 MONTH) AS late_lines
  FROM lines WHERE invoice_ts IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN revenue_at_close <> 0 THEN 100 * (revenue - revenue_at_close) / revenue_at_close END AS change_pct
FROM months
"""

ACTIVE_CUSTOMERS_SQL = _on_silver("""
WITH bought AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day
                FROM silver WHERE NOT is_return AND invoice_ts IS NOT NULL)
SELECT d.day, count(DISTINCT b.customer_id) FILTER (WHERE b.day > d.day - 7) AS active_7,
       count(DISTINCT b.customer_id) FILTER (WHERE b.day > d.day - 30) AS active_30,
       count(DISTINCT b.customer_id) AS active_365
FROM (SELECT DISTINCT day FROM bought) d JOIN bought b ON b.day <= d.day AND b.day > d.day - 365
GROUP BY 1
""")

REVENUE_CONCENTRATION_SQL = _on_silver("""
WITH customers AS (SELECT customer_id, coalesce(sum(amount), 0) AS exact FROM silver WHERE NOT is_return GROUP BY 1),
ranked AS (SELECT *, row_number() OVER down AS position, sum(exact) OVER down AS running, sum(exact) OVER () AS total
           FROM customers WINDOW down AS (ORDER BY exact DESC, customer_id))
SELECT customer_id, CAST(exact AS DOUBLE) AS revenue, position,
       CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS running_share,
       CASE WHEN total = 0 THEN NULL WHEN (running - exact) * 100 < total * 80 THEN 'A'
            WHEN (running - exact) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
""")

DAILY_ORDERS_FORECAST_SQL = _on_silver("""
WITH sold AS (SELECT CAST(invoice_ts AS DATE) AS day, count(DISTINCT invoice_no) AS orders
              FROM silver WHERE NOT is_return AND invoice_ts IS NOT NULL GROUP BY 1),
span AS (SELECT min(day) AS first, max(day) AS last FROM sold),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
counted AS (SELECT day, coalesce(orders, 0) AS orders FROM days LEFT JOIN sold USING (day)),
ahead AS (SELECT last + CAST(i AS INTEGER) AS day, CASE WHEN i <= 0 THEN last - 28 ELSE last END AS origin
          FROM span, generate_series(-27, 28) AS g(i))
SELECT a.day, coalesce(avg(c.orders) FILTER (WHERE dayofweek(c.day) = dayofweek(a.day)), avg(c.orders), 0) AS orders
FROM ahead a LEFT JOIN counted c ON c.day <= a.origin AND c.day > a.origin - 182
WHERE a.day IS NOT NULL GROUP BY 1
""")
