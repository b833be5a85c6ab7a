"""Common table expressions (CTEs) shared by the SQL queries, in DuckDB's dialect."""


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from `expr`."""
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def chi_square_tail_sql(statistic: str, dof: str) -> str:
    """Build SQL for the chi-square survival function, as one minus the CDF's series expansion."""
    exponent = f"(({dof}) / 2 + j)"
    term = f"exp({exponent} * ln(({statistic}) / 2) - ({statistic}) / 2 - lgamma({exponent} + 1))"
    cdf = f"list_sum(list_transform(range(({statistic})::BIGINT + 100), lambda j: {term}))"
    return f"""CASE WHEN ({dof}) = 0 OR ({statistic}) IS NULL THEN NULL
                    WHEN ({statistic}) <= 0 THEN 1.0
                    ELSE greatest(1 - {cdf}, 0) END"""


def classified_lines_cte(name: str, source: str) -> str:
    """Build the CTE `name`, which deduplicates, trims and classifies the raw lines in `source`."""
    return f"""
{name} AS (
    SELECT invoice_no, stock_code, {strip_sql("description")} AS description, quantity, invoice_date,
           unit_price, customer_id, {strip_sql("country")} AS country,
           CASE WHEN invoice_no LIKE 'C%' THEN 'Cancellation'
                WHEN quantity < 0 THEN 'Adjustment'
                WHEN quantity > 0 AND unit_price > 0 THEN 'Sale'
                ELSE 'Other' END AS transaction_type,
           quantity * unit_price AS total_amount,
           quantity * unit_price::DECIMAL(18, 3) AS exact_amount,
           invoice_date::DATE AS line_date
    FROM (SELECT DISTINCT {RAW_COLUMNS} FROM {source}))"""


def merchandise_ctes(name: str, source: str) -> str:
    """Build CTEs over `source`: merchandise sales (`name`) and pair weights (`<name>_pairs`)."""
    return f"""
{name} AS (
    SELECT * FROM (SELECT * REPLACE (upper({strip_sql("stock_code")}) AS stock_code) FROM {source})
    WHERE transaction_type = 'Sale'
      AND stock_code NOT IN ('POST', 'DOT', 'M', 'C2', '23444', 'AMAZONFEE', 'S', 'B')),
{name}_held AS (SELECT DISTINCT invoice_no, stock_code FROM {name}),
{name}_pairs AS (
    SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS weight
    FROM {name}_held a JOIN {name}_held b USING (invoice_no)
    WHERE a.stock_code < b.stock_code GROUP BY ALL)"""


def markov_chain_ctes(by_country: bool) -> str:
    """Build the activity `states`, `moves` and transition `matrix` CTEs, per country or overall."""
    series = "country_daily" if by_country else "daily"
    countries = (
        "SELECT DISTINCT country FROM arrivals"
        if by_country
        else "SELECT 'all' AS country"
    )
    return f"""
ratios AS (
    SELECT *, avg(invoices) OVER same AS weekday_mean,
           (invoices * count(*) OVER same)::DOUBLE / sum(invoices) OVER same AS activity_ratio
    FROM {series} WHERE isodow(sale_date) != 6
    WINDOW same AS (PARTITION BY country, isodow(sale_date)) QUALIFY weekday_mean > 0),
terciles AS (
    SELECT country, quantile_cont(activity_ratio, 1 / 3) AS low_upper,
           quantile_cont(activity_ratio, 2 / 3) AS medium_upper
    FROM ratios GROUP BY ALL),
states AS (SELECT *, {STATE} AS state FROM ratios JOIN terciles USING (country)),
state_names AS (SELECT unnest(['Low', 'Medium', 'High']) AS state),
moves AS (
    SELECT country, state, lead(state) OVER days AS next_state FROM states
    WINDOW days AS (PARTITION BY country ORDER BY sale_date)
    QUALIFY lead(sale_date) OVER days - sale_date <= 3),
matrix AS (
    SELECT c.country, a.state, b.state AS next_state, count(m.state) AS transitions,
           transitions / nullif(sum(transitions) OVER (PARTITION BY c.country, a.state), 0)
               AS probability
    FROM ({countries}) c CROSS JOIN state_names a CROSS JOIN state_names b
    LEFT JOIN moves m ON m.country = c.country AND m.state = a.state AND m.next_state = b.state
    GROUP BY c.country, a.state, b.state)"""


RAW_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
AMOUNT = "sum(exact_amount)::DOUBLE"
STATE = """CASE WHEN activity_ratio <= low_upper + 1e-12 THEN 'Low'
                WHEN activity_ratio <= medium_upper + 1e-12 THEN 'Medium' ELSE 'High' END"""
HISTORY_AND_FEED = "(FROM invoice_lines UNION ALL BY NAME FROM invoice_feed)"

LINES_CTES = f"""WITH RECURSIVE {classified_lines_cte("lines", "invoice_lines")},
sales AS (SELECT * FROM lines WHERE transaction_type = 'Sale')"""

RFM_CTES = f"""{LINES_CTES},
purchases AS (SELECT * FROM sales WHERE customer_id IS NOT NULL),
rfm AS (
    SELECT customer_id,
           ((SELECT max(line_date) FROM purchases) + 1 - max(line_date))::INT AS recency,
           count(DISTINCT invoice_no) AS frequency, {AMOUNT} AS monetary
    FROM purchases GROUP BY customer_id)"""

PRODUCTS_CTES = f"""{LINES_CTES}, {merchandise_ctes("goods", "lines")},
entries AS (SELECT invoice_no, stock_code, min(description) AS description FROM goods GROUP BY ALL),
labels AS (
    SELECT stock_code, coalesce(description, '') AS description, votes
    FROM (SELECT stock_code, description, count(description) AS votes FROM entries GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY votes DESC, description) = 1),
named_pairs AS (
    SELECT product_a, a.description AS description_a, product_b, b.description AS description_b,
           weight
    FROM goods_pairs JOIN labels a ON a.stock_code = product_a
    JOIN labels b ON b.stock_code = product_b),
partners AS (
    SELECT product_a AS stock_code, product_b AS companion, weight FROM goods_pairs
    UNION ALL SELECT product_b, product_a, weight FROM goods_pairs),
arcs AS (SELECT * FROM partners WHERE weight >= 100)"""

SERIES_CTES = f"""{PRODUCTS_CTES},
arrivals AS (
    SELECT invoice_no, min(invoice_date) AS arrived_at, min(line_date) AS sale_date,
           first(country ORDER BY invoice_date, country) AS country
    FROM sales GROUP BY invoice_no),
calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
               AS sale_date,
           max(sale_date) - 55 AS test_start
    FROM arrivals),
daily AS (
    SELECT sale_date, test_start, count(invoice_no) AS invoices, 'all' AS country
    FROM calendar LEFT JOIN arrivals USING (sale_date) GROUP BY sale_date, test_start),
country_daily AS (
    SELECT country, sale_date, count(invoice_no) AS invoices
    FROM calendar CROSS JOIN (SELECT DISTINCT country FROM arrivals)
    LEFT JOIN arrivals USING (country, sale_date) GROUP BY ALL),
product_daily AS (
    SELECT stock_code, sale_date, test_start, count(invoice_no) AS invoices
    FROM calendar CROSS JOIN (SELECT DISTINCT stock_code FROM entries)
    LEFT JOIN (FROM entries JOIN arrivals USING (invoice_no)) USING (stock_code, sale_date)
    GROUP BY ALL)"""
