-- Year-over-year change in monthly net revenue by kind of customer.
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn FROM order_extract
), sums AS (
    SELECT customer_id AS c, year(order_date)::INT AS y, month(order_date)::INT AS m,
           SUM(COALESCE(CAST(CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) * (unit_revenue - unit_cost) AS DECIMAL(38,4)), 0)) AS net
    FROM latest JOIN product_prices ON product = product_type
    WHERE rn = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), months AS (SELECT y, m, SUM(net) AS net FROM sums GROUP BY ALL)
SELECT n.y AS year, n.m AS month, (n.net - o.net)::DECIMAL(38,4) AS net_change,
       COALESCE((SELECT SUM(s.net) FROM sums s WHERE s.y = n.y AND s.m = n.m
                 AND s.c NOT IN (SELECT p.c FROM sums p WHERE p.y = n.y - 1 AND p.m = n.m)), 0)::DECIMAL(38,4) AS from_new,
       COALESCE((SELECT -SUM(s.net) FROM sums s WHERE s.y = n.y - 1 AND s.m = n.m
                 AND s.c NOT IN (SELECT p.c FROM sums p WHERE p.y = n.y AND p.m = n.m)), 0)::DECIMAL(38,4) AS from_lost,
       COALESCE((SELECT SUM(s.net - p.net) FROM sums s JOIN sums p ON p.c = s.c AND p.m = s.m AND p.y = s.y - 1
                 WHERE s.y = n.y AND s.m = n.m), 0)::DECIMAL(38,4) AS from_staying
FROM months n JOIN months o ON o.y = n.y - 1 AND o.m = n.m
