"""DuckDB SQL for the expected results of the data quality checks."""

from itertools import pairwise

from tillroll.plans.common_sql import (
    CLOCK_HOUR_EXPR,
    SHOP_ID_EXPR,
    ratings,
    build_sales_report_ctes,
)
from tillroll.schemas import CATEGORY_COLUMNS

RECEIPT_LINE_CHECKS = f"""
WITH flagged AS (
    SELECT year_month,
           shop IS NULL AS null_shop,
           shop IS NOT NULL AND {SHOP_ID_EXPR} IS NULL AS no_shop_id,
           receipt_id IS NULL AS null_receipt,
           {CLOCK_HOUR_EXPR} IS NULL AS bad_time,
           product_id IS NULL AS null_product,
           product_id IS NOT NULL AND listed IS NULL AS unlisted_product,
           NOT (null_shop OR no_shop_id OR null_receipt OR bad_time OR null_product
                OR unlisted_product) AS clean_lines
    FROM receipt_lines
    LEFT JOIN (SELECT DISTINCT product_id, true AS listed FROM catalogue) USING (product_id)
)
SELECT year_month, count(*) AS line_count, sum(COLUMNS(* EXCLUDE year_month)::INT)::BIGINT
FROM flagged GROUP BY year_month"""

_MULTI_PARENT_CATEGORIES_SQL = "".join(
    f"""
UNION ALL
SELECT 'split_{child}', {child}, count(*) FROM catalogue WHERE {child} IS NOT NULL
GROUP BY {child} HAVING count(DISTINCT {parent}) > 1"""
    for parent, child in pairwise(CATEGORY_COLUMNS)
)

CATALOGUE_CHECKS = f"""
SELECT CASE WHEN product_id IS NULL THEN 'null_id'
            WHEN count(DISTINCT [category_0, category_1, category_2, category_3]) = 1 THEN 'repeated_id'
            ELSE 'conflicting_id' END AS problem,
       product_id::VARCHAR AS subject, count(*) AS row_count
FROM catalogue GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
{_MULTI_PARENT_CATEGORIES_SQL}"""

CATALOGUE_COVERAGE = """
SELECT product_id, 'unlisted' AS status, count(*) AS amount, count(DISTINCT shop) AS shops
FROM receipt_lines ANTI JOIN catalogue USING (product_id) WHERE product_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT DISTINCT product_id, 'unsold', 0, 0
FROM catalogue ANTI JOIN receipt_lines USING (product_id) WHERE product_id IS NOT NULL"""

SHOP_ID_AUDIT = f"""
WITH labels AS (
    SELECT shop, {SHOP_ID_EXPR} AS shop_id, count(*) AS line_count
    FROM receipt_lines WHERE shop IS NOT NULL GROUP BY ALL
)
SELECT *, count(shop_id) OVER (PARTITION BY shop_id) AS labels_with_id FROM labels"""

REUSED_RECEIPT_NUMBERS = """
SELECT receipt_id, count(DISTINCT (shop, year_month)) AS uses, count(DISTINCT shop) AS shops,
       count(DISTINCT year_month) AS months, count(*) AS line_count
FROM receipt_lines WHERE receipt_id IS NOT NULL AND shop IS NOT NULL AND year_month IS NOT NULL
GROUP BY receipt_id HAVING uses > 1"""

RESULT_KEY_CHECKS = f"""
WITH {ratings("receipt_lines")}, {build_sales_report_ctes("receipt_lines")},
candidates(table_name, key, number) AS (
    SELECT 'shoprecs', any_value(shop_id)::VARCHAR, 0 FROM ratings GROUP BY shop
    UNION ALL SELECT DISTINCT 'itemrecs', product_id::VARCHAR, product_id FROM ratings
    UNION ALL SELECT 'top10products', product_id::VARCHAR, amount FROM best
    UNION ALL SELECT 'busiesthourofday', hour, amount FROM hours
    UNION ALL SELECT 'top3popularcategoryproduct', category, 0 FROM categories
),
keys AS (
    SELECT table_name, nullif(key, '') AS usable_key, count(*) AS n,
           count(*) FILTER (TRY_CAST(number AS INTEGER) IS NULL) AS wide
    FROM candidates GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (usable_key IS NULL), 0)::BIGINT AS null_keys,
       count(usable_key) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(wide), 0)::BIGINT AS too_large,
       null_keys + repeated_keys + too_large = 0 AS passed
FROM (VALUES ('shoprecs'), ('itemrecs'), ('top10products'), ('busiesthourofday'),
             ('top3popularcategoryproduct')) AS names(table_name)
LEFT JOIN keys USING (table_name) GROUP BY table_name"""
