-- Versions of each order with validity periods.
WITH staged AS (SELECT DISTINCT * FROM order_extract),
flagged AS (
    SELECT *,
           COALESCE(customer_id IS NOT DISTINCT FROM LAG(customer_id) OVER w
                AND product IS NOT DISTINCT FROM LAG(product) OVER w
                AND units_sold IS NOT DISTINCT FROM LAG(units_sold) OVER w
                AND order_date IS NOT DISTINCT FROM LAG(order_date) OVER w
                AND LAG(extracted_at) OVER w IS NOT NULL, false) AS same
    FROM staged WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
)
SELECT order_id, customer_id, product,
       CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units_sold,
       order_date, extracted_at AS valid_from,
       LEAD(extracted_at) OVER w AS valid_to,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS version
FROM flagged WHERE NOT same
WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
