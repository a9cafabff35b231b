SELECT column_name, raw_value, count(*) AS occurrences FROM (
  SELECT 'distance' AS column_name, distance AS raw_value FROM runner_orders
  WHERE NOT (distance IS NULL OR lower(trim(distance)) IN ('', 'null', 'nan')) AND (TRY_CAST(regexp_replace(distance, '[^0-9.]', '', 'g') AS DOUBLE) IS NULL OR distance LIKE '%-%')
  UNION ALL
  SELECT 'duration', duration FROM runner_orders
  WHERE NOT (duration IS NULL OR lower(trim(duration)) IN ('', 'null', 'nan')) AND (TRY_CAST(regexp_replace(duration, '[^0-9.]', '', 'g') AS DOUBLE) IS NULL OR duration LIKE '%-%')
) GROUP BY ALL
