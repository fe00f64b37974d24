-- Orders and net revenue per month, from the order table as of each extract.
WITH rows_kept AS (
    SELECT DISTINCT * FROM order_extract WHERE customer_id IS NOT NULL
), versions AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS replaced_at
    FROM rows_kept
), extracts AS (SELECT DISTINCT extracted_at AS at FROM order_extract)
SELECT e.at AS extracted_at, year(order_date)::INT AS year, month(order_date)::INT AS month, COUNT(*) AS orders,
       SUM(CAST(CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) * (unit_revenue - unit_cost) AS DECIMAL(38,4)))::DECIMAL(38,4) AS total_net
FROM extracts e
JOIN versions v ON v.extracted_at <= e.at AND (v.replaced_at IS NULL OR v.replaced_at > e.at)
JOIN product_prices p ON v.product = p.product_type
WHERE order_date IS NOT NULL
GROUP BY ALL
