-- Net revenue and active months over all orders of each customer id.
WITH priced AS (
    SELECT o.order_id, o.customer_id, o.order_date, p.product_type,
           CAST(CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) * (unit_revenue - unit_cost) AS DECIMAL(38,4)) AS net
    FROM (SELECT * FROM order_extract
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1) o
    JOIN product_prices p ON o.product = p.product_type
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, MIN(order_date) AS first_order,
       COUNT(DISTINCT date_trunc('month', order_date))::INT AS months_active,
       SUM(net)::DECIMAL(38,4) AS total_net
FROM priced GROUP BY customer_id
