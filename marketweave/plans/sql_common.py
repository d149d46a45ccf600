"""SQL fragments shared by the DuckDB statements of the jobs.

The statements state the expected results over views named like the snapshot
tables; the tests run them in DuckDB and compare with the Spark jobs.
"""

# Orders whose products text is a JSON array, with lines typed as in order_lines.
ORDER_LINES_CTE = """
ok_orders AS (
  SELECT * FROM requests
  WHERE CASE WHEN json_valid(products) THEN json_type(products) = 'ARRAY' ELSE false END
),
raw_lines AS (
  SELECT orderID, userID, status, created_at, total_price,
         unnest(from_json(products, '["JSON"]')) AS j,
         generate_subscripts(from_json(products, '["JSON"]'), 1) - 1 AS position
  FROM ok_orders
),
lines AS (
  SELECT orderID, CAST(position AS INTEGER) AS position,
         upper(trim(j->>'productID')) AS productID, j->>'product_name' AS product_name,
         j->>'supplierID' AS supplierID,
         TRY_CAST(trim(j->>'price') AS DECIMAL(10,2)) AS price,
         TRY_CAST(trim(j->>'quantity') AS INTEGER) AS quantity,
         userID, status, created_at, total_price
  FROM raw_lines
),
pairs AS (
  SELECT DISTINCT supplierID, orderID, userID, status, total_price, created_at
  FROM lines WHERE supplierID IS NOT NULL
)
"""
