-- The order table after deleting every row whose order date is set.
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM order_extract
),
current_orders AS (
    SELECT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units, order_date, extracted_at
    FROM latest WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT order_id, customer_id, product, units AS units_sold, order_date FROM current_orders WHERE NOT COALESCE(order_date IS NOT NULL, false)
