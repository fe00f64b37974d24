-- Order table of earliest rows with its date column refilled from each order's latest row.
WITH staged AS (SELECT DISTINCT * FROM order_extract),
earliest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at) AS rn FROM staged
),
newest AS (
    SELECT order_id, order_date,
           ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM staged
)
SELECT e.order_id, e.customer_id, e.product, CAST(sign(e.units_sold) * floor(abs(e.units_sold) + 0.5) AS DECIMAL(18,0)) AS units_sold,
       n.order_date
FROM earliest e JOIN newest n ON n.order_id = e.order_id AND n.rn = 1
WHERE e.rn = 1 AND e.customer_id IS NOT NULL
