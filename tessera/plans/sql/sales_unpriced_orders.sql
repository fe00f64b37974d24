-- Current orders whose product matches no price-list entry, per product text.
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM order_extract
),
current_orders AS (
    SELECT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units, order_date, extracted_at
    FROM latest WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT product, COUNT(*) AS orders, CAST(SUM(units) AS DECIMAL(38,0)) AS total_units,
       COALESCE(lower(trim(product)) IN (SELECT lower(product_type) FROM product_prices), false) AS fixable
FROM current_orders
WHERE product IS NULL OR product NOT IN (SELECT product_type FROM product_prices)
GROUP BY product
