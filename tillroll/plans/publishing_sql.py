"""DuckDB SQL for the expected output of the publishing jobs."""

from tillroll.plans.common_sql import (
    CSV_LINES_CTE,
    HOUR_TEXT_EXPR,
    LATEST_MONTH_SUBQUERY,
    CATEGORY_PATHS_CTE,
    SHOP_ID_EXPR,
    build_receipt_labels_query,
    build_mining_ctes,
    build_sales_report_ctes,
)
from tillroll.plans.ingest_sql import CATALOGUE_CSV_UPSERT

# Covers only the five CSV-sourced tables of publish_all_results, since SQL cannot read the workbooks.
REPORT_ROW_COUNTS = f"""
WITH RECURSIVE {CSV_LINES_CTE}, updated AS ({CATALOGUE_CSV_UPSERT}),
{build_sales_report_ctes("ok_lines", "updated")}, {build_mining_ctes(build_receipt_labels_query("ok_lines", catalogue="updated"))},
keys(table_name, key) AS (
    SELECT 'top10products', product_id::VARCHAR FROM best
    UNION ALL SELECT 'busiesthourofday', hour FROM hours
    UNION ALL SELECT 'top3popularcategoryproduct', category FROM categories
    UNION ALL SELECT 'mostpopulariteminabasket', 'id' FROM sets
    UNION ALL SELECT 'ifthen', 'id' FROM rules
)
SELECT table_name, count(nullif(key, '')) AS table_rows, count(*) - table_rows AS rejected_rows,
       count(*) AS csv_rows
FROM keys GROUP BY table_name"""

PUBLISH_RERUN_AFTER_STOP = f"""
WITH RECURSIVE {build_sales_report_ctes("receipt_lines")}, {build_mining_ctes(build_receipt_labels_query("receipt_lines"))}
SELECT 'top10products' AS table_name, count(*) AS table_rows, coalesce(sum(amount), 0)::BIGINT AS total
FROM best
UNION ALL SELECT 'busiesthourofday', count(*), coalesce(sum(amount), 0)::BIGINT FROM hours WHERE hour <> ''
UNION ALL SELECT 'top3popularcategoryproduct', count(*), NULL FROM categories WHERE category <> ''
UNION ALL SELECT 'mostpopulariteminabasket', count(*), coalesce(sum(freq), 0)::BIGINT FROM sets
UNION ALL SELECT 'ifthen', count(*), NULL FROM rules"""

SALES_REPORTS_JOB_FROM_CSV = f"""
WITH {CSV_LINES_CTE}, {build_sales_report_ctes("ok_lines")}
SELECT 'top10products' AS report, product_id::VARCHAR AS entry, amount, description FROM best
UNION ALL SELECT 'busiesthourofday', hour, amount, NULL FROM hours WHERE hour <> ''
UNION ALL SELECT 'top3popularcategoryproduct', category, NULL, NULL FROM categories WHERE category <> ''"""

MARKET_BASKET_JOB_FROM_CSV = f"""
WITH RECURSIVE {CSV_LINES_CTE}, {build_mining_ctes(build_receipt_labels_query("ok_lines"))}
SELECT 'mostpopulariteminabasket' AS table_name, items, NULL AS consequent, freq,
       NULL AS confidence, NULL AS lift
FROM sets
UNION ALL SELECT 'ifthen', antecedent, consequent, NULL, confidence, lift FROM rules"""

KEYED_TABLE_RELOAD = f"""
SELECT product_id, count(*) AS amount FROM receipt_lines
WHERE product_id IS NOT NULL AND year_month = {LATEST_MONTH_SUBQUERY} GROUP BY product_id"""


def _build_report_rows_subquery(lines_table: str) -> str:
    return f"""(
    WITH {build_sales_report_ctes(lines_table)}
    SELECT 'top10products' AS report, product_id::VARCHAR AS entry, amount FROM best
    UNION ALL SELECT 'busiesthourofday', hour, amount FROM hours WHERE hour <> ''
    UNION ALL SELECT 'top3popularcategoryproduct', category, NULL FROM categories WHERE category <> ''
)"""


PUBLISHED_REPORT_CHANGES = f"""
WITH earlier AS (SELECT * FROM receipt_lines WHERE coalesce(year_month <> {LATEST_MONTH_SUBQUERY}, true))
SELECT report, entry,
       CASE WHEN was.entry IS NULL THEN 'added' WHEN now.entry IS NULL THEN 'removed' ELSE 'altered' END
       AS change, was.amount AS previous_amount, now.amount
FROM {_build_report_rows_subquery("earlier")} AS was FULL JOIN {_build_report_rows_subquery("receipt_lines")} AS now USING (report, entry)
WHERE was.entry IS NULL OR now.entry IS NULL OR was.amount <> now.amount"""

BASKET_CSV_EXPORT = f"""
SELECT basket AS receipt_id, count(item)::INT AS label_count,
       coalesce(string_agg(item, ',' ORDER BY item), '') AS items
FROM (SELECT DISTINCT * FROM ({build_receipt_labels_query("receipt_lines")})) GROUP BY basket"""

ENRICHED_LINES = f"""
WITH {CATEGORY_PATHS_CTE}
SELECT shop, {SHOP_ID_EXPR} AS shop_id, receipt_id, {HOUR_TEXT_EXPR} AS hour, product_id, year_month,
       category_0, category_1, category_2, category_3
FROM receipt_lines JOIN paths USING (product_id)"""
