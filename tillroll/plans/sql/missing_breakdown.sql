SELECT column_name, value_class, count(*) AS count FROM (
  SELECT 'exclusions' AS column_name,
         CASE WHEN exclusions IS NULL OR exclusions = 'null' THEN 'NULL' WHEN exclusions = '' THEN 'Empty' ELSE 'Valid' END AS value_class
  FROM customer_orders
  UNION ALL
  SELECT 'extras',
         CASE WHEN extras IS NULL OR extras = 'null' THEN 'NULL' WHEN extras = '' THEN 'Empty' ELSE 'Valid' END
  FROM customer_orders
) GROUP BY ALL
