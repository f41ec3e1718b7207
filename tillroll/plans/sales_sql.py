"""DuckDB SQL for the expected results of the sales queries."""

from tillroll.plans.common_sql import (
    CLOCK_HOUR_EXPR,
    HOUR_TEXT_EXPR,
    CATEGORY_PATHS_CTE,
    PRODUCTS_CTE,
    VALID_MONTH_PREDICATE,
    ratings,
    build_sales_report_ctes,
)

_BEST_SELLER_REPORT_QUERY = (
    "SELECT product_id::VARCHAR AS product_id, amount, description FROM best"
)

TOP_PRODUCTS = (
    f"WITH {build_sales_report_ctes('receipt_lines')} {_BEST_SELLER_REPORT_QUERY}"
)

BUSIEST_HOURS = f"WITH {build_sales_report_ctes('receipt_lines')} SELECT * FROM hours"

TOP_PRODUCT_CATEGORIES = (
    f"WITH {build_sales_report_ctes('receipt_lines')} SELECT * FROM categories"
)

TOP_PRODUCTS_ONE_SHOP = f"""
WITH shop_lines AS (SELECT * FROM receipt_lines WHERE shop = 'Sklep13'), {build_sales_report_ctes("shop_lines")}
{_BEST_SELLER_REPORT_QUERY}"""

_SHOP_BEST_SELLERS_CTE = f"""{PRODUCTS_CTE},
shop_best AS (
    SELECT shop, product_id, count(*) AS amount, description, category,
           (row_number() OVER (PARTITION BY shop ORDER BY count(*) DESC, product_id))::INT AS position
    FROM receipt_lines JOIN products USING (product_id) WHERE shop IS NOT NULL
    GROUP BY shop, product_id, description, category QUALIFY position <= 10
)"""

TOP_PRODUCTS_PER_SHOP = f"""
WITH {_SHOP_BEST_SELLERS_CTE} SELECT shop, position, product_id, amount, description FROM shop_best"""

SHOP_TOP_CATEGORIES = f"""
WITH {_SHOP_BEST_SELLERS_CTE},
ranked AS (
    SELECT shop, (row_number() OVER (PARTITION BY shop ORDER BY max(amount) DESC, category))::INT AS place,
           category, max(amount) AS best_amount
    FROM shop_best WHERE category IS NOT NULL GROUP BY shop, category
)
SELECT shop, place AS position, category, best_amount FROM ranked WHERE place <= 3"""

TOP_PRODUCTS_PER_MONTH = f"""
WITH ranked AS (
    SELECT year_month, product_id, count(*) AS amount,
           TRY_CAST(year_month || '-01' AS DATE) AS first_day,
           (row_number() OVER (PARTITION BY year_month ORDER BY count(*) DESC, product_id))::INT AS position
    FROM receipt_lines WHERE {VALID_MONTH_PREDICATE} AND product_id IN (SELECT product_id FROM catalogue)
    GROUP BY year_month, product_id
)
SELECT now.year_month, now.position, now.product_id, now.amount,
       earlier.position AS previous_position, coalesce(earlier.amount, 0) AS previous_amount
FROM ranked AS now
LEFT JOIN ranked AS earlier
  ON earlier.product_id = now.product_id AND earlier.first_day = now.first_day - INTERVAL 1 MONTH
WHERE now.position <= 10"""

PRODUCT_SALES_RANKING = f"""
WITH {PRODUCTS_CTE},
sold AS (
    SELECT product_id, description, count(*) AS amount
    FROM receipt_lines JOIN products USING (product_id) GROUP BY ALL
)
SELECT product_id, row_number() OVER by_sales - 1 AS id, amount,
       (sum(amount) OVER by_sales)::BIGINT / (sum(amount) OVER ())::BIGINT AS cumulative_share, description
FROM sold WINDOW by_sales AS (ORDER BY amount DESC, product_id)"""

BUSIEST_HOURS_COMPLETE_LINES = f"""
WITH hours AS (
    SELECT {HOUR_TEXT_EXPR} AS hour, count(*) AS amount FROM receipt_lines
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY amount DESC, hour))::INT AS position FROM hours"""

SHOP_PEAK_HOURS = f"""
WITH hours AS (
    SELECT shop, {CLOCK_HOUR_EXPR} AS hour, count(*) AS amount, count(DISTINCT receipt_id) AS receipts
    FROM receipt_lines WHERE shop IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
)
SELECT shop, (row_number() OVER (PARTITION BY shop ORDER BY amount DESC, hour))::INT AS position,
       hour, amount, receipts, amount / (sum(amount) OVER (PARTITION BY shop))::BIGINT AS share
FROM hours QUALIFY position <= 3"""

CATEGORY_HOUR_PROFILE = f"""
WITH {PRODUCTS_CTE},
hours AS (
    SELECT category, {CLOCK_HOUR_EXPR} AS hour, count(*) AS amount
    FROM receipt_lines JOIN products USING (product_id) WHERE hour IS NOT NULL GROUP BY ALL
)
SELECT *, amount / (sum(amount) OVER (PARTITION BY category))::BIGINT AS share FROM hours"""

CATEGORY_SALES_TOTALS = f"""
WITH {CATEGORY_PATHS_CTE}
SELECT (4 - bit_count(grouping(category_0, category_1, category_2, category_3)))::INT AS depth,
       category_0, category_1, category_2, category_3,
       count(*) AS amount, count(DISTINCT product_id) AS products
FROM receipt_lines JOIN paths USING (product_id)
GROUP BY ROLLUP (category_0, category_1, category_2, category_3) HAVING count(*) > 0"""

_SHOP_RANKING_CTE = f"""{ratings("receipt_lines")},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shop ORDER BY amount DESC, product_id) - 1 AS place
    FROM ratings
)"""

BEST_SELLER_LISTS = f"""
WITH {_SHOP_RANKING_CTE}
SELECT shop, list({{'product_id': product_id, 'amount': amount}} ORDER BY place) AS pairs,
       '[' || string_agg('{{"product_id":' || product_id || ',"amount":' || amount || '}}', ','
                         ORDER BY place) || ']' AS products,
       string_agg(product_id::VARCHAR, ',' ORDER BY place) AS product_ids
FROM ranked WHERE place < 10 GROUP BY shop"""

BEST_SELLER_PAGES = f"""
WITH {_SHOP_RANKING_CTE}
SELECT shop, (place // 10)::INT AS page,
       list(product_id ORDER BY place) AS product_ids, list(amount ORDER BY place) AS amounts
FROM ranked GROUP BY shop, page"""

ASSORTMENT_GAPS = """
WITH chain AS (
    SELECT product_id, (row_number() OVER (ORDER BY count(*) DESC, product_id))::INT AS chain_position,
           count(*) AS chain_amount
    FROM receipt_lines WHERE product_id IN (SELECT product_id FROM catalogue)
    GROUP BY product_id QUALIFY chain_position <= 100
),
shops AS (SELECT DISTINCT shop FROM receipt_lines WHERE shop IS NOT NULL)
SELECT shop, product_id, chain_position, chain_amount
FROM (SELECT shop, unnest((SELECT list(product_id) FROM chain)) AS product_id FROM shops)
ANTI JOIN receipt_lines USING (shop, product_id)
JOIN chain USING (product_id)"""

_VALUED_LINES_CTE = """
valued AS (
    SELECT *, CASE WHEN regexp_full_match(net_value, '-?[0-9]{1,9}([.,][0-9]{1,2})?')
                   THEN CAST(replace(net_value, ',', '.') AS DECIMAL(11, 2)) END AS value
    FROM receipt_lines
)"""

NET_SALES_REPORT = f"""
WITH {_VALUED_LINES_CTE}, {PRODUCTS_CTE}
SELECT year_month, shop, category, count(*) AS line_count, count(*) - count(value) AS unreadable_lines,
       CAST(coalesce(sum(value) FILTER (value > 0), 0) AS DECIMAL(28, 2)) AS sales,
       CAST(coalesce(sum(-value) FILTER (value < 0), 0) AS DECIMAL(28, 2)) AS returns,
       CAST(coalesce(sum(value), 0) AS DECIMAL(28, 2)) AS net_sales
FROM valued LEFT JOIN products USING (product_id) GROUP BY ALL"""

PROMOTION_BASKET_EFFECT = f"""
WITH {_VALUED_LINES_CTE},
usable AS (FROM valued WHERE receipt_id IS NOT NULL AND product_id IS NOT NULL AND value IS NOT NULL),
marked AS (
    SELECT 'promo_a' AS marker, promo_a AS mark, * FROM usable
    UNION ALL SELECT 'promo_b', promo_b, * FROM usable
),
purchases AS (
    SELECT marker, product_id, count(*) AS lines, sum(value) AS paid,
           sum(sum(value)) OVER (PARTITION BY marker, receipt_id) - sum(value) AS rest,
           bool_or(mark IS NOT DISTINCT FROM '1') AS promoted,
           bool_and(mark IS NOT DISTINCT FROM '0') AS plain
    FROM marked GROUP BY marker, receipt_id, product_id
)
SELECT marker, product_id,
       count(*) FILTER (promoted) AS promoted_receipts,
       CAST(sum(paid) FILTER (promoted) AS DOUBLE) / sum(lines) FILTER (promoted) AS promoted_price,
       CAST(sum(rest) FILTER (promoted) AS DOUBLE) / count(*) FILTER (promoted) AS promoted_rest,
       count(*) FILTER (plain) AS plain_receipts,
       CAST(sum(paid) FILTER (plain) AS DOUBLE) / sum(lines) FILTER (plain) AS plain_price,
       CAST(sum(rest) FILTER (plain) AS DOUBLE) / count(*) FILTER (plain) AS plain_rest
FROM purchases GROUP BY marker, product_id HAVING bool_or(promoted)"""

SHOP_DEMAND_FORECAST = f"""
WITH dated AS (
    SELECT shop, product_id, year_month[:4]::INT * 12 + year_month[6:]::INT - 1 AS month
    FROM receipt_lines WHERE shop IS NOT NULL AND product_id IS NOT NULL AND {VALID_MONTH_PREDICATE}
),
targets AS (SELECT max(month) AS latest, unnest([max(month), max(month) + 1]) AS target FROM dated),
past AS (SELECT *, 0.5 ** (target - month - 1) AS weight FROM dated JOIN targets ON month < target),
chain AS (SELECT target, count(*) AS lines, sum(weight) AS recent FROM past GROUP BY target),
shares AS (
    SELECT target, product_id, count(*) / lines AS part, (sum(weight) + 20) / (part * recent + 20) AS trend
    FROM past JOIN chain USING (target) GROUP BY target, product_id, lines, recent
),
shops AS (
    SELECT target, shop, count(*) AS shop_lines, count(DISTINCT month) AS months,
           sum(weight) / (2 - min(weight)) AS volume
    FROM past GROUP BY target, shop
),
pairs AS (
    SELECT target, latest, shop, product_id, count(*) AS earlier,
           count(*) FILTER (month = target - 1) AS previous_amount
    FROM past GROUP BY ALL
),
outcomes AS (SELECT month AS target, shop, product_id, count(*) AS sold FROM dated GROUP BY ALL)
SELECT printf('%04d-%02d', target // 12, target % 12 + 1) AS year_month, shop, product_id,
       volume * part * trend * (earlier + 4) / (shop_lines * part + 4) AS forecast,
       CASE WHEN target = latest THEN coalesce(sold, 0) END AS amount,
       previous_amount, earlier / months AS mean_amount
FROM pairs JOIN shops USING (target, shop) JOIN shares USING (target, product_id)
LEFT JOIN outcomes USING (target, shop, product_id)"""
