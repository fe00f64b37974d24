-- Customers quiet for longer than between any two of their order days.
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn FROM order_extract
), days AS (
    SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM latest
    WHERE rn = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT a.customer_id, a.day, a.day - (SELECT MAX(b.day) FROM days b WHERE b.customer_id = a.customer_id AND b.day < a.day) AS gap
    FROM days a
), found AS (
    SELECT customer_id, COUNT(*) AS order_days, MAX(day) AS last_order_day, MAX(gap)::INT AS longest_gap,
           ((SELECT CAST(MAX(extracted_at) AS DATE) FROM order_extract) - MAX(day))::INT AS days_quiet
    FROM gaps GROUP BY customer_id HAVING COUNT(*) > 1
)
SELECT *, days_quiet > longest_gap AS overdue FROM found
