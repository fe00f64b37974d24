-- The order table right after the extract of 2020-06-29 06:00.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM order_extract
    WHERE customer_id IS NOT NULL AND extracted_at <= TIMESTAMP '2020-06-29 06:00:00'
)
SELECT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units_sold, order_date, extracted_at AS last_extract
FROM ranked WHERE rn = 1
