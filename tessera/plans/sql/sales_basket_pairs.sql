-- Product types ordered by one customer on one day, by pair.
WITH priced AS (
    SELECT o.order_id, o.customer_id, o.order_date, p.product_type,
           CAST(CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) * (unit_revenue - unit_cost) AS DECIMAL(38,4)) AS net
    FROM (SELECT * FROM order_extract
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1) o
    JOIN product_prices p ON o.product = p.product_type
    WHERE customer_id IS NOT NULL
), items AS (
    SELECT DISTINCT customer_id, order_date::DATE AS day, product_type
    FROM priced WHERE order_date IS NOT NULL
), single AS (
    SELECT product_type, COUNT(*) AS baskets FROM items GROUP BY product_type
), pairs AS (
    SELECT a.product_type AS product_a, b.product_type AS product_b, COUNT(*) AS baskets
    FROM items a JOIN items b
      ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_type < b.product_type
    GROUP BY ALL
)
SELECT product_a, product_b, p.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       p.baskets::DOUBLE * (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, day FROM items))
           / (a.baskets::DOUBLE * b.baskets) AS lift
FROM pairs p JOIN single a ON a.product_type = product_a JOIN single b ON b.product_type = product_b
