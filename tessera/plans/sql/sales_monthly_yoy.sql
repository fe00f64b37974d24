-- Monthly net revenue beside the same month a year earlier.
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
),
monthly AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           CAST(SUM(net) AS DECIMAL(38,4)) AS total_net
    FROM priced WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.year, m.month, m.total_net, p.total_net AS prior_net,
       (CAST((CAST(m.total_net AS DOUBLE) - CAST(p.total_net AS DOUBLE)) AS DOUBLE) / NULLIF(CAST(p.total_net AS DOUBLE), 0) * 100) AS yoy_pct
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
