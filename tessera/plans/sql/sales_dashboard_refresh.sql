-- The four dashboard panels, one below the other.
WITH priced AS (
    SELECT o.order_id, o.customer_id, o.order_date, p.product_type,
           CAST(CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) * (unit_revenue - unit_cost) AS DECIMAL(38,4)) AS net
    FROM (SELECT * FROM order_extract
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1) o
    JOIN product_prices p ON o.product = p.product_type
    WHERE customer_id IS NOT NULL
), people AS (SELECT DISTINCT * FROM customer_master)
SELECT 'monthly_net' AS panel, strftime(order_date, '%Y') AS label,
       strftime(order_date, '%m') AS detail, SUM(net)::DOUBLE AS value
FROM priced WHERE order_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'customer_net', name, NULL, SUM(net)::DOUBLE
FROM priced LEFT JOIN people USING (customer_id) GROUP BY name
UNION ALL
SELECT 'product_share', product_type, NULL,
       SUM(net)::DOUBLE * 100 / (SELECT nullif(SUM(net), 0)::DOUBLE FROM priced)
FROM priced GROUP BY product_type
UNION ALL
SELECT 'customers_by_state', country, state_province, COUNT(DISTINCT customer_id)::DOUBLE
FROM priced JOIN people USING (customer_id) GROUP BY country, state_province
