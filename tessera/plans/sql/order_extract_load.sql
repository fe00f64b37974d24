-- Distinct staged rows with an order id and a customer id, units rounded.
SELECT DISTINCT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units_sold, order_date, extracted_at
FROM order_extract
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
