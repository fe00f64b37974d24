-- One row per month with priced orders, and the last extract that changed one of its lines.
WITH listed AS (
    SELECT order_id, extracted_at,
           CASE WHEN product_type IS NOT NULL AND order_date IS NOT NULL THEN date_trunc('month', order_date)::DATE END AS month,
           customer_id, product, order_date, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units,
           unit_revenue - unit_cost AS margin
    FROM (SELECT DISTINCT * FROM order_extract WHERE customer_id IS NOT NULL)
    LEFT JOIN product_prices ON product = product_type
), lines AS (
    SELECT *, CASE WHEN month IS NOT NULL THEN struct_pack(customer_id, product, order_date, units) END AS line
    FROM listed
), versions AS (
    SELECT *, lag(line) OVER w AS old_line, lag(month) OVER w AS old_month, lead(extracted_at) OVER w IS NULL AS is_last
    FROM lines
    WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
), changes AS (
    SELECT month, extracted_at FROM versions WHERE line IS DISTINCT FROM old_line
    UNION ALL
    SELECT old_month, extracted_at FROM versions WHERE line IS DISTINCT FROM old_line
), changed AS (
    SELECT month, max(extracted_at) AS changed_at FROM changes GROUP BY month
)
SELECT year(month)::INT AS year, month(month)::INT AS month, COUNT(*) AS orders,
       SUM(CAST(units * margin AS DECIMAL(38,4)))::DECIMAL(38,4) AS total_net, any_value(changed_at) AS changed_at
FROM versions JOIN changed USING (month)
WHERE is_last
GROUP BY versions.month
