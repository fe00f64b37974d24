-- Staged rows and units per extract beside the order table's, with a match flag.
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
    FROM order_extract
),
current_orders AS (
    SELECT order_id, customer_id, product, CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0)) AS units, order_date, extracted_at
    FROM latest WHERE rn = 1 AND customer_id IS NOT NULL
),
source AS (
    SELECT extracted_at, COUNT(*) AS source_rows, CAST(SUM(CAST(sign(units_sold) * floor(abs(units_sold) + 0.5) AS DECIMAL(18,0))) AS DECIMAL(38,0)) AS source_units
    FROM (SELECT DISTINCT * FROM order_extract) WHERE customer_id IS NOT NULL GROUP BY extracted_at
),
tab AS (
    SELECT extracted_at, COUNT(*) AS table_rows, CAST(SUM(units) AS DECIMAL(38,0)) AS table_units
    FROM current_orders GROUP BY extracted_at
)
SELECT COALESCE(s.extracted_at, t.extracted_at) AS extracted_at,
       COALESCE(s.source_rows, 0) AS source_rows, s.source_units,
       COALESCE(t.table_rows, 0) AS table_rows, t.table_units,
       COALESCE(s.source_rows, 0) = COALESCE(t.table_rows, 0)
           AND s.source_units IS NOT DISTINCT FROM t.table_units AS matches
FROM source s FULL OUTER JOIN tab t ON s.extracted_at = t.extracted_at
