-- Total net revenue and its average per distinct customer name, truncated at 4 decimals.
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
one AS (SELECT SUM(net) AS total_net, COUNT(DISTINCT name) AS names FROM detail)
SELECT CAST(total_net AS DECIMAL(38,4)) AS total_net,
       CASE WHEN names > 0 THEN
           CAST(CAST(CAST(total_net * 10000 AS HUGEINT) // names AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4))
       END AS avg_net
FROM one
