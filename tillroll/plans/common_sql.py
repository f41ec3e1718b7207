"""DuckDB SQL expressions and CTEs shared by the reference queries."""

from __future__ import annotations

from tillroll.schemas import CATALOGUE_HEADERS, RECEIPT_HEADERS

SHOP_ID_EXPR = "TRY_CAST(regexp_extract(shop, '[0-9]+') AS INTEGER)"
HOUR_TEXT_EXPR = "split_part(receipt_time, ':', 1)"
_HOUR_DIGITS_EXPR = (
    "TRY_CAST(regexp_extract(receipt_time, '^([0-9]{1,2}):', 1) AS INTEGER)"
)
CLOCK_HOUR_EXPR = f"CASE WHEN {_HOUR_DIGITS_EXPR} <= 23 THEN {_HOUR_DIGITS_EXPR} END"
VALID_MONTH_PREDICATE = "regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')"
LATEST_MONTH_SUBQUERY = (
    f"(SELECT max(year_month) FROM receipt_lines WHERE {VALID_MONTH_PREDICATE})"
)


def _build_products_subquery(catalogue: str) -> str:
    return f"""(
    SELECT product_id, min(category_0) AS category, min(category_3) AS description
    FROM {catalogue} WHERE product_id IS NOT NULL GROUP BY product_id
)"""


PRODUCTS_CTE = f"products AS {_build_products_subquery('catalogue')}"

CATEGORY_PATHS_CTE = """
paths AS (
    SELECT * FROM catalogue WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY category_0 NULLS LAST, category_1 NULLS LAST,
                 category_2 NULLS LAST, category_3 NULLS LAST) = 1
)"""

SCANS_CTE = "scans AS (SELECT DISTINCT ON (scan_id) * FROM line_feed)"

LATEST_RECEIPT_FILES_SUBQUERY = """(
    SELECT * FROM receipt_files
    QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name)
)"""


def build_sales_report_ctes(lines_table: str, catalogue: str = "catalogue") -> str:
    """Build the ``best`` (top ten sellers), ``hours`` and ``categories`` CTEs over ``lines_table``."""
    return f"""
best AS (
    SELECT product_id, count(*) AS amount, description, category
    FROM {lines_table} JOIN {_build_products_subquery(catalogue)} USING (product_id)
    GROUP BY ALL ORDER BY amount DESC, product_id LIMIT 10
),
hours AS (SELECT {HOUR_TEXT_EXPR} AS hour, count(*) AS amount FROM {lines_table} GROUP BY ALL),
categories AS (
    SELECT category FROM best WHERE category IS NOT NULL
    GROUP BY category ORDER BY max(amount) DESC, category LIMIT 3
)"""


def ratings(lines_table: str) -> str:
    """Build the ``ratings`` CTE over ``lines_table``."""
    return f"""
ratings AS (
    SELECT shop, product_id, {SHOP_ID_EXPR} AS shop_id, count(*) AS amount,
           (sum(count(*)) OVER (PARTITION BY shop))::BIGINT AS shop_total,
           amount / shop_total AS rating
    FROM {lines_table} WHERE shop IS NOT NULL AND product_id IS NOT NULL
    GROUP BY shop, product_id
)"""


def build_receipt_labels_query(
    lines_table: str,
    partition_expr: str = "0",
    label_col: str = "category_3",
    catalogue: str = "catalogue",
) -> str:
    """Build the input query for ``build_mining_ctes``, selecting each receipt's labels from ``lines_table``."""
    return f"""
    SELECT {partition_expr} AS part, receipt_id AS basket, {label_col} AS item
    FROM {lines_table} JOIN {catalogue} USING (product_id) WHERE receipt_id IS NOT NULL"""


def build_mining_ctes(items_query: str, min_freq: int = 1, max_size: int = 1000) -> str:
    """Build the ``contents``, ``sets`` and ``rules`` CTEs, mined per ``part``. Requires ``WITH RECURSIVE``.

    ``items_query`` must return ``part``, ``basket`` and ``item`` columns; ``item`` may be null.
    """
    return f"""
contents AS MATERIALIZED (SELECT DISTINCT * FROM ({items_query})),
totals AS (SELECT part, count(DISTINCT basket) AS n FROM contents GROUP BY part),
held(part, n, basket, items) AS (
    SELECT part, n, basket, [item] FROM contents JOIN totals USING (part) WHERE item IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY part, item) >= greatest({min_freq}, (n + 999) // 1000)
    UNION ALL
    SELECT part, n, basket, list_append(items, item) FROM held JOIN contents USING (part, basket)
    WHERE item > items[-1] AND len(items) < {max_size}
    QUALIFY count(*) OVER (PARTITION BY part, items, item) >= greatest({min_freq}, (n + 999) // 1000)
),
sets AS MATERIALIZED (SELECT part, n, items, count(*) AS freq FROM held GROUP BY ALL),
rules AS (
    SELECT whole.part, whole.n, rest.items AS antecedent, single.items[1] AS consequent, whole.freq,
           rest.freq AS antecedent_freq, single.freq AS consequent_freq,
           whole.freq / rest.freq AS confidence, confidence / (single.freq / whole.n) AS lift
    FROM (SELECT *, unnest(items) AS implied FROM sets) AS whole
    JOIN sets AS single ON single.part = whole.part AND single.items = [implied]
    JOIN sets AS rest ON rest.part = whole.part
     AND rest.items = list_filter(whole.items, lambda item: item <> implied)
)"""


_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _build_csv_lines_subquery(files_table: str, headers: dict[str, str]) -> str:
    exprs = {
        name: f"fields[list_position(header, '{header}')]"
        for name, header in headers.items()
    }
    raw_id = exprs["product_id"]
    exprs["product_id"] = (
        f"CASE WHEN regexp_full_match({raw_id}, '[0-9]{{1,18}}') THEN {raw_id} END::BIGINT"
    )
    columns = ", ".join(
        f"CASE WHEN status = 'ok' THEN {expr} END AS {name}"
        for name, expr in exprs.items()
    )
    return f"""(
    WITH texts AS (
        SELECT file_id, file_name,
               regexp_split_to_array(regexp_replace(csv_text, '^\\x{{FEFF}}', ''), '\\r?\\n') AS lines
        FROM {files_table}
    ),
    numbered AS (
        SELECT file_id, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM texts
    ),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda field: nullif(
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) END AS fields
        FROM numbered
    )
    SELECT file_id, file_name, line_no,
           CASE WHEN len(fields) = len(header) THEN 'ok' ELSE 'malformed' END AS status, {columns}
    FROM split JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1 AND line <> ''
)"""


CSV_LINES_CTE = f"""
csv_lines AS MATERIALIZED {_build_csv_lines_subquery(LATEST_RECEIPT_FILES_SUBQUERY, RECEIPT_HEADERS)},
ok_lines AS (SELECT * FROM csv_lines WHERE status = 'ok')"""

EXPORTED_PRODUCTS_CTE = (
    f"exported AS {_build_csv_lines_subquery('catalogue_files', CATALOGUE_HEADERS)}"
)
