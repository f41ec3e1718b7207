"""DuckDB SQL for the expected final tables of the streaming jobs, computed over the full archive."""

from tillroll.plans.common_sql import (
    CSV_LINES_CTE,
    SCANS_CTE,
    build_receipt_labels_query,
    build_mining_ctes,
    ratings,
    build_sales_report_ctes,
)

_LATE = "sent_at > sold_at + INTERVAL 2 HOUR"

STREAM_RECEIPT_FOLDER = f"""
WITH {CSV_LINES_CTE}
SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines, count(product_id) AS product_lines
FROM csv_lines GROUP BY file_name"""

STREAM_LINE_LANDING = f"WITH {SCANS_CTE} SELECT *, {_LATE} AS late FROM scans"

STREAM_TOP_PRODUCTS = f"""
WITH {SCANS_CTE}, {build_sales_report_ctes("scans")}
SELECT product_id::VARCHAR AS product_id, amount, description FROM best"""

STREAM_BUSIEST_HOURS = f"WITH {SCANS_CTE}, {build_sales_report_ctes('scans')} SELECT * FROM hours WHERE hour <> ''"

STREAM_SHOP_RATINGS = (
    f"WITH {SCANS_CTE}, {ratings('scans')} SELECT * EXCLUDE shop_total FROM ratings"
)

STREAM_SHOP_HOURLY_SALES = f"""
WITH {SCANS_CTE}
SELECT shop, date_trunc('hour', sold_at) AS hour_start,
       count(*) FILTER (NOT {_LATE}) AS amount, count(*) FILTER ({_LATE}) AS late_amount
FROM scans WHERE shop IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL"""

STREAM_RECEIPT_BASKETS = f"""
WITH {SCANS_CTE},
usable AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY shop, receipt_id ORDER BY sold_at)
                        + INTERVAL 10 MINUTE AS opens
    FROM scans SEMI JOIN catalogue USING (product_id)
    WHERE shop IS NOT NULL AND receipt_id IS NOT NULL AND NOT {_LATE}
),
visits AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY shop, receipt_id ORDER BY sold_at) AS visit
    FROM usable
)
SELECT shop, receipt_id, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       count(DISTINCT scan_id) AS line_count, list_sort(list_distinct(list(category_3))) AS items
FROM visits JOIN catalogue USING (product_id) GROUP BY shop, receipt_id, visit"""

STREAM_PAIR_RULES = f"""
WITH RECURSIVE {build_mining_ctes(build_receipt_labels_query("line_feed"), max_size=2)}
SELECT antecedent[1] AS antecedent, consequent, freq, confidence, lift FROM rules"""

STREAM_SCAN_SUGGESTIONS = f"""
WITH RECURSIVE {SCANS_CTE}, {build_mining_ctes(build_receipt_labels_query("receipt_lines"), max_size=2)}
SELECT scan_id, antecedent[1] AS antecedent, consequent, confidence
FROM scans JOIN catalogue USING (product_id) JOIN rules ON antecedent[1] = category_3
ANTI JOIN catalogue AS own ON own.product_id = scans.product_id AND own.category_3 = consequent
QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY confidence DESC, consequent, rules.antecedent) = 1"""
