-- Each customer name against the exact median of name totals.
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
people AS (SELECT DISTINCT * FROM customer_master),
detail AS (
    SELECT pr.*, c.name, c.phone, c.address, c.city, c.state_province, c.zip, c.country, c.notes
    FROM priced pr LEFT JOIN people c ON pr.customer_id = c.customer_id
),
per_name AS (
    SELECT name AS customer, CAST(SUM(gross) AS DECIMAL(38,4)) AS total_gross,
           CAST(SUM(net) AS DECIMAL(38,4)) AS total_net
    FROM detail GROUP BY name
),
ordered AS (
    SELECT total_net, ROW_NUMBER() OVER (ORDER BY total_net) AS k, COUNT(*) OVER () AS n
    FROM per_name WHERE total_net IS NOT NULL
),
goal AS (
    SELECT (MAX(CASE WHEN k = (n + 1) // 2 THEN total_net END)
            + MAX(CASE WHEN k = n // 2 + 1 THEN total_net END)) / 2 AS goal
    FROM ordered
)
SELECT customer, total_net,
       CASE WHEN total_net >= (SELECT goal FROM goal) THEN 'Meet or Above Goal' ELSE 'Below Goal' END AS kpi
FROM per_name
