-- The order table kept by the stream: latest row with a customer per order.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM order_extract WHERE customer_id IS NOT NULL
)
SELECT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units_sold, order_date, extracted_at AS last_extract
FROM ranked WHERE rn = 1
