-- Order ids that break NOT NULL or the primary key if all staged rows were appended.
WITH staged AS (SELECT DISTINCT * FROM order_extract),
per_order AS (
    SELECT order_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls
    FROM staged GROUP BY order_id
)
SELECT 'customer_id_null' AS rule, order_id, CAST(nulls AS BIGINT) AS n_rows FROM per_order WHERE nulls > 0
UNION ALL
SELECT 'duplicate_key', order_id, CAST(rows AS BIGINT) FROM per_order WHERE rows > 1
