-- What each extract changed per order.
WITH staged AS (SELECT DISTINCT * FROM order_extract),
rows_ AS (SELECT * FROM staged WHERE customer_id IS NOT NULL),
cmp AS (
    SELECT order_id, extracted_at,
           LAG(extracted_at) OVER w IS NULL AS is_new,
           customer_id IS DISTINCT FROM LAG(customer_id) OVER w AS d1,
           product IS DISTINCT FROM LAG(product) OVER w AS d2,
           units_sold IS DISTINCT FROM LAG(units_sold) OVER w AS d3,
           order_date IS DISTINCT FROM LAG(order_date) OVER w AS d4
    FROM rows_ WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
)
SELECT order_id, extracted_at,
       CASE WHEN is_new THEN 'new' WHEN d1 OR d2 OR d3 OR d4 THEN 'changed' ELSE 'same' END AS change,
       CASE WHEN is_new THEN []::VARCHAR[]
            ELSE list_filter([CASE WHEN d1 THEN 'customer_id' END, CASE WHEN d2 THEN 'product' END,
                              CASE WHEN d3 THEN 'units_sold' END, CASE WHEN d4 THEN 'order_date' END],
                             lambda x: x IS NOT NULL) END AS changed_columns
FROM cmp
