"""DuckDB reference SQL for the CSV ingestion queries."""

from tillroll.plans.common_sql import (
    CSV_LINES_CTE,
    EXPORTED_PRODUCTS_CTE,
    CATEGORY_PATHS_CTE,
)

INGEST_RECEIPT_CSV = f"WITH {CSV_LINES_CTE} SELECT * EXCLUDE file_name FROM csv_lines"

CATALOGUE_CSV_UPSERT = f"""
WITH {CATEGORY_PATHS_CTE}, {EXPORTED_PRODUCTS_CTE}
SELECT product_id, category_0, category_1, category_2, category_3, file_id AS source_file_id
FROM (SELECT * FROM paths UNION ALL BY NAME SELECT * FROM exported WHERE product_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1"""

MONTHLY_COUNTS_MERGE = f"""
WITH {CSV_LINES_CTE}
SELECT year_month, shop, product_id, count(*) AS amount
FROM ok_lines WHERE shop IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
