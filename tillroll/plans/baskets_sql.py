"""DuckDB reference SQL for the exact market-basket queries."""

from tillroll.plans.common_sql import (
    LATEST_MONTH_SUBQUERY,
    PRODUCTS_CTE,
    VALID_MONTH_PREDICATE,
    build_receipt_labels_query,
    build_mining_ctes,
)

_LABELS = build_receipt_labels_query("receipt_lines")

RECEIPT_BASKETS = f"""
SELECT basket AS receipt_id, list_sort(list_distinct(list(item))) AS items
FROM ({_LABELS}) GROUP BY basket"""

RECEIPT_LABEL_LISTS = f"""
WITH {PRODUCTS_CTE},
labelled AS (
    SELECT receipt_id, description, count(*) OVER (PARTITION BY receipt_id, description) AS copies
    FROM receipt_lines JOIN products USING (product_id) WHERE receipt_id IS NOT NULL
)
SELECT receipt_id, count(*) AS line_count,
       coalesce(list_sort(list(description) FILTER (description IS NOT NULL)), []) AS labels,
       coalesce(list_sort(list_distinct(list(description) FILTER (copies > 1))), []) AS repeated_labels
FROM labelled GROUP BY receipt_id"""

BASKET_SIZE_DISTRIBUTION = f"""
WITH sizes AS (
    SELECT len(items)::INT AS label_count, count(*) AS baskets FROM ({RECEIPT_BASKETS}) GROUP BY ALL
)
SELECT *, baskets / (sum(baskets) OVER ())::BIGINT AS share,
       (sum(baskets) OVER (ORDER BY label_count))::BIGINT / (sum(baskets) OVER ())::BIGINT AS cumulative_share
FROM sizes"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {build_mining_ctes(_LABELS)}
SELECT items, freq, row_number() OVER (ORDER BY freq DESC, items) - 1 AS id FROM sets"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {build_mining_ctes(_LABELS)}
SELECT antecedent, [rules.consequent] AS consequent, confidence, lift,
       row_number() OVER (ORDER BY confidence DESC, antecedent, rules.consequent) - 1 AS id
FROM rules"""

INFORMATIVE_RULES = f"""
WITH RECURSIVE {build_mining_ctes(_LABELS)}
SELECT rule.antecedent, rule.consequent, rule.freq, rule.confidence,
       coalesce(max(simpler.confidence), rule.consequent_freq / rule.n) AS baseline,
       (rule.confidence - baseline)
       / nullif(sqrt(baseline * (1 - baseline) / rule.antecedent_freq), 0) AS z
FROM rules AS rule
LEFT JOIN rules AS simpler
  ON simpler.consequent = rule.consequent AND len(simpler.antecedent) = len(rule.antecedent) - 1
 AND list_has_all(rule.antecedent, simpler.antecedent)
GROUP BY rule.antecedent, rule.consequent, rule.freq, rule.confidence,
         rule.antecedent_freq, rule.consequent_freq, rule.n
HAVING z >= 3"""

CLOSED_ITEMSETS = f"""
WITH RECURSIVE {build_mining_ctes(_LABELS)}
SELECT items, freq, items NOT IN (SELECT antecedent FROM rules) AS maximal
FROM sets WHERE items NOT IN (SELECT antecedent FROM rules WHERE freq = antecedent_freq)"""

_LEVELS = " UNION ALL ".join(
    build_receipt_labels_query("receipt_lines", str(level), f"category_{level}")
    for level in range(3)
)

HIERARCHY_ITEMSETS = f"""
WITH RECURSIVE {build_mining_ctes(_LEVELS)}
SELECT part AS level, items, freq, freq / n AS support FROM sets"""

_PRODUCT_CONTENTS = """
    SELECT 0 AS part, receipt_id AS basket, product_id AS item FROM receipt_lines
    WHERE receipt_id IS NOT NULL AND product_id IS NOT NULL"""

PRODUCT_ASSOCIATION_RULES = f"""
WITH RECURSIVE {build_mining_ctes(_PRODUCT_CONTENTS)}
SELECT antecedent, consequent, freq, confidence, lift FROM rules"""

SHOP_ASSOCIATION_RULES = f"""
WITH RECURSIVE {build_mining_ctes(build_receipt_labels_query("receipt_lines", "shop"), min_freq=3, max_size=2)}
SELECT part AS shop, antecedent[1] AS antecedent, consequent, freq, confidence, lift FROM rules"""

MONTHLY_RULE_CONFIDENCE = f"""
WITH contents AS (
    SELECT DISTINCT year_month, receipt_id, category_3 AS label
    FROM receipt_lines JOIN catalogue USING (product_id) WHERE receipt_id IS NOT NULL AND {VALID_MONTH_PREDICATE}
),
singles AS (
    SELECT year_month, label AS antecedent, count(*) AS antecedent_baskets FROM contents GROUP BY ALL
),
pairs AS (
    SELECT year_month, one.label AS antecedent, other.label AS consequent, count(*) AS both_baskets
    FROM contents AS one JOIN contents AS other USING (year_month, receipt_id)
    WHERE one.label <> other.label GROUP BY ALL
),
rules AS (
    SELECT antecedent, consequent, sum(both_baskets)::BIGINT AS freq FROM pairs GROUP BY ALL
    HAVING 1000 * freq >= (SELECT count(DISTINCT (year_month, receipt_id)) FROM contents)
)
SELECT antecedent, consequent, year_month, antecedent_baskets, coalesce(both_baskets, 0) AS both_baskets,
       coalesce(both_baskets, 0) / antecedent_baskets AS confidence,
       freq / (sum(antecedent_baskets) OVER (PARTITION BY antecedent, consequent))::BIGINT
           AS overall_confidence
FROM rules JOIN singles USING (antecedent) LEFT JOIN pairs USING (antecedent, consequent, year_month)"""

RULE_HOLDOUT_CHECK = f"""
WITH RECURSIVE
history AS (SELECT * FROM receipt_lines WHERE {VALID_MONTH_PREDICATE} AND year_month < {LATEST_MONTH_SUBQUERY}),
latest AS (SELECT * FROM receipt_lines WHERE year_month = {LATEST_MONTH_SUBQUERY}),
{build_mining_ctes(build_receipt_labels_query("history"))},
tests AS (SELECT list_distinct(list(item)) AS items FROM ({build_receipt_labels_query("latest")}) GROUP BY basket),
by_label AS (SELECT unnest(items) AS label, items FROM tests)
SELECT antecedent, consequent, confidence,
       count(items) AS test_baskets, count(items) FILTER (list_contains(items, consequent)) AS test_hits,
       test_hits / nullif(test_baskets, 0) AS test_confidence
FROM rules LEFT JOIN by_label ON label = antecedent[1] AND list_has_all(items, antecedent)
GROUP BY antecedent, consequent, confidence"""

BASKET_SUGGESTIONS = f"""
WITH RECURSIVE {build_mining_ctes(_LABELS)},
fired AS (
    SELECT held.basket, consequent, max(confidence) AS confidence
    FROM held JOIN rules ON antecedent = items
    ANTI JOIN contents ON contents.basket = held.basket AND item = consequent
    GROUP BY ALL
)
SELECT basket AS receipt_id,
       (row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, consequent))::INT AS position,
       consequent AS label, confidence
FROM fired QUALIFY position <= 3"""

RULE_STOCKING_GAPS = f"""
WITH RECURSIVE {build_mining_ctes(_LABELS, max_size=2)},
sold AS (
    SELECT DISTINCT shop, category_3 AS label FROM receipt_lines JOIN catalogue USING (product_id)
    WHERE shop IS NOT NULL
)
SELECT sold.shop, consequent AS missing_label, count(*) AS rule_count,
       first(sold.label ORDER BY confidence DESC, sold.label) AS best_antecedent,
       max(confidence) AS confidence
FROM sold JOIN rules ON antecedent[1] = sold.label
ANTI JOIN sold AS stocked ON stocked.shop = sold.shop AND stocked.label = consequent
WHERE freq::HUGEINT * n > antecedent_freq::HUGEINT * consequent_freq
GROUP BY sold.shop, consequent"""

CO_PURCHASE_GROUPS = f"""
WITH RECURSIVE {build_mining_ctes(_LABELS, max_size=2)},
links AS (
    SELECT antecedent[1] AS label, consequent AS linked FROM rules
    WHERE freq::HUGEINT * n >= 3 * antecedent_freq::HUGEINT * consequent_freq
),
reached(label, other) AS (
    SELECT items[1], items[1] FROM sets WHERE len(items) = 1
    UNION
    SELECT reached.label, linked FROM reached JOIN links ON links.label = other
)
SELECT label, min(other) AS group_label, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.label = reached.label) AS links
FROM reached GROUP BY label"""

STORED_RECEIPT_PROFILES = f"""
SELECT * FROM (
    SELECT receipt_id, count(*) AS line_count, count(DISTINCT product_id) AS products,
           count(DISTINCT shop) AS shops, count(DISTINCT year_month) AS months
    FROM receipt_lines WHERE receipt_id IS NOT NULL GROUP BY receipt_id
) LEFT JOIN ({RECEIPT_BASKETS}) USING (receipt_id)"""
