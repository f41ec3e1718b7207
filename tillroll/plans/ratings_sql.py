"""DuckDB SQL for the expected results of the exact rating queries."""

from tillroll.plans.common_sql import ratings

SHOP_PRODUCT_RATINGS = f"WITH {ratings('receipt_lines')} SELECT * FROM ratings"

RATING_BASELINE_ERRORS = f"""
WITH {ratings("receipt_lines")},
predicted AS (
    SELECT rating, avg(rating) OVER () AS overall, avg(rating) OVER (PARTITION BY shop) AS by_shop,
           avg(rating) OVER (PARTITION BY product_id) AS by_product
    FROM ratings
)
SELECT 'zero' AS predictor, count(*) AS rating_count, sqrt(avg(rating ^ 2)) AS rmse FROM predicted
UNION ALL SELECT 'global_mean', count(*), sqrt(avg((rating - overall) ^ 2)) FROM predicted
UNION ALL SELECT 'shop_mean', count(*), sqrt(avg((rating - by_shop) ^ 2)) FROM predicted
UNION ALL SELECT 'product_mean', count(*), sqrt(avg((rating - by_product) ^ 2)) FROM predicted"""

PRODUCT_BEST_SHOPS = f"""
WITH {ratings("receipt_lines")}
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY rating DESC, shop))::INT AS position,
       shop, amount, rating
FROM ratings QUALIFY position <= 10"""
