-- Rows of staging, the order table and the reporting detail.
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM order_extract
),
current_orders AS (
    SELECT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units, order_date, extracted_at
    FROM latest WHERE rn = 1 AND customer_id IS NOT NULL
),
priced AS (
    SELECT o.*, p.product_type, p.unit_revenue, p.unit_cost,
           CAST(o.units * p.unit_revenue AS DECIMAL(38,4)) AS gross,
           CAST(o.units * (p.unit_revenue - p.unit_cost) AS DECIMAL(38,4)) AS net
    FROM current_orders o JOIN product_prices p ON o.product = p.product_type
)
SELECT 'staging' AS object, COUNT(*) AS n_rows FROM order_extract
UNION ALL SELECT 'orders', COUNT(*) FROM current_orders
UNION ALL SELECT 'detail', COUNT(*) FROM priced
