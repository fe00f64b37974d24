-- Per month, distinct ordering customers and those who also ordered the month before.
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM order_extract
),
current_orders AS (
    SELECT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units, order_date, extracted_at
    FROM latest WHERE rn = 1 AND customer_id IS NOT NULL
),
active AS (
    SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
    FROM current_orders WHERE order_date IS NOT NULL
),
per_month AS (
    SELECT a.m, COUNT(*) AS customers, COUNT(b.customer_id) AS returning_customers
    FROM active a LEFT JOIN active b ON b.customer_id = a.customer_id AND b.m = a.m - 1
    GROUP BY a.m
)
SELECT CAST(floor(t.m / 12) AS INTEGER) AS year, CAST(t.m % 12 + 1 AS INTEGER) AS month,
       t.customers, t.returning_customers,
       t.returning_customers::DOUBLE / p.customers * 100 AS retention_pct
FROM per_month t LEFT JOIN per_month p ON p.m = t.m - 1
