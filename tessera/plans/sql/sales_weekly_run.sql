-- What each extract did to the order table, and the table and sales view after it.
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, product, order_date, extracted_at,
           CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units
    FROM order_extract
), taken AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS replaced_at
    FROM delivered WHERE customer_id IS NOT NULL
), extracts AS (SELECT DISTINCT extracted_at AS taken_at FROM order_extract),
states AS (
    SELECT e.taken_at, COUNT(*) AS table_rows, COUNT(product_type) AS view_rows,
           SUM(CAST(units * (unit_revenue - unit_cost) AS DECIMAL(38,4)))::DECIMAL(38,4) AS total_net
    FROM extracts e
    JOIN taken t ON t.extracted_at <= e.taken_at AND (t.replaced_at IS NULL OR t.replaced_at > e.taken_at)
    LEFT JOIN product_prices p ON t.product = p.product_type
    GROUP BY e.taken_at
), steps AS (
    SELECT n.extracted_at AS taken_at, COUNT(*) FILTER (WHERE o.order_id IS NULL) AS inserted,
           COUNT(*) FILTER (WHERE o.order_id IS NOT NULL AND (n.customer_id, n.product, n.units, n.order_date)
               IS DISTINCT FROM (o.customer_id, o.product, o.units, o.order_date)) AS changed,
           COUNT(*) AS taken
    FROM taken n LEFT JOIN taken o ON o.order_id = n.order_id AND o.replaced_at = n.extracted_at
    GROUP BY n.extracted_at
), refused AS (
    SELECT extracted_at AS taken_at, COUNT(*) AS rejected FROM delivered WHERE customer_id IS NULL GROUP BY 1
)
SELECT taken_at AS extracted_at, COALESCE(inserted, 0)::BIGINT AS inserted, COALESCE(changed, 0)::BIGINT AS changed,
       COALESCE(taken - inserted - changed, 0)::BIGINT AS unchanged, COALESCE(rejected, 0)::BIGINT AS rejected,
       COALESCE(table_rows, 0)::BIGINT AS table_rows, COALESCE(view_rows, 0)::BIGINT AS view_rows, total_net
FROM extracts LEFT JOIN states USING (taken_at) LEFT JOIN steps USING (taken_at) LEFT JOIN refused USING (taken_at)
