WITH flagged AS (
    SELECT r.*,
           CASE WHEN regexp_full_match(rating_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(rating_date, '%d-%m-%Y') AS DATE) END AS parsed_date,
           rating_id IS NOT NULL AND count(*) OVER (PARTITION BY rating_id) > 1 AS dup
    FROM runner_ratings r
), valid_ratings AS (
    SELECT rating_id, order_id, runner_id, rating, parsed_date AS rating_date
    FROM flagged
    WHERE rating_id IS NOT NULL AND order_id IS NOT NULL AND runner_id IS NOT NULL
      AND (rating IS NULL OR rating BETWEEN 1 AND 5)
      AND (rating_date IS NULL OR parsed_date IS NOT NULL)
      AND NOT dup
)
SELECT * FROM (VALUES
  ('null_rating_id', (SELECT count(*) FROM flagged WHERE rating_id IS NULL)),
  ('null_order_id', (SELECT count(*) FROM flagged WHERE order_id IS NULL)),
  ('null_runner_id', (SELECT count(*) FROM flagged WHERE runner_id IS NULL)),
  ('rating_out_of_range', (SELECT count(*) FROM flagged WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5)),
  ('bad_rating_date', (SELECT count(*) FROM flagged WHERE rating_date IS NOT NULL AND parsed_date IS NULL)),
  ('duplicate_rating_id', (SELECT count(*) FROM flagged WHERE dup))
) AS t(rule, violations)
