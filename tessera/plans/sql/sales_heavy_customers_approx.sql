-- Customers holding at least 1% of current orders, with their share.
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM order_extract
),
current_orders AS (
    SELECT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units, order_date, extracted_at
    FROM latest WHERE rn = 1 AND customer_id IS NOT NULL
),
per_id AS (SELECT customer_id, COUNT(*) AS orders FROM current_orders GROUP BY customer_id)
SELECT customer_id, CAST(orders AS DOUBLE) / (SELECT SUM(orders) FROM per_id) AS share_approx
FROM per_id
WHERE CAST(orders AS DOUBLE) / (SELECT SUM(orders) FROM per_id) >= 0.01
