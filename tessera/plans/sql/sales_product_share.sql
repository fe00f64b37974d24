-- Each product type's percentage of company gross and net revenue.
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
per_product AS (SELECT product_type, SUM(gross) AS gross, SUM(net) AS net FROM priced GROUP BY product_type)
SELECT product_type,
       (CAST(gross AS DOUBLE) / NULLIF(CAST((SELECT SUM(gross) FROM per_product) AS DOUBLE), 0) * 100) AS gross_pct,
       (CAST(net AS DOUBLE) / NULLIF(CAST((SELECT SUM(net) FROM per_product) AS DOUBLE), 0) * 100) AS net_pct
FROM per_product
