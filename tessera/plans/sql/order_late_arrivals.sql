-- Per extract, orders first delivered and those delivered more than 7 days after their date.
WITH staged AS (SELECT DISTINCT * FROM order_extract),
firsts AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at) AS rn
    FROM staged WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
d AS (
    SELECT extracted_at, epoch_us(extracted_at) - epoch_us(order_date) AS delay_us
    FROM firsts WHERE rn = 1
)
SELECT extracted_at, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE delay_us > 7 * 86400000000) AS late_orders,
       CAST(floor(MAX(delay_us) FILTER (WHERE delay_us > 7 * 86400000000) / 86400000000) AS INTEGER)
           AS max_delay_days
FROM d GROUP BY extracted_at
