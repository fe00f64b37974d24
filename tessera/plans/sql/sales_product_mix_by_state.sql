-- Share of each product type in the net revenue of a country and state.
WITH priced AS (
    SELECT o.order_id, o.customer_id, o.order_date, p.product_type,
           CAST(CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) * (unit_revenue - unit_cost) AS DECIMAL(38,4)) AS net
    FROM (SELECT * FROM order_extract
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1) o
    JOIN product_prices p ON o.product = p.product_type
    WHERE customer_id IS NOT NULL
), totals AS (
    SELECT country, state_province, product_type, SUM(net)::DECIMAL(38,4) AS total_net
    FROM priced LEFT JOIN (SELECT DISTINCT * FROM customer_master) USING (customer_id)
    GROUP BY ALL
)
SELECT *, total_net::DOUBLE * 100
          / nullif(SUM(total_net) OVER (PARTITION BY country, state_province), 0)::DOUBLE AS net_pct
FROM totals
