WITH sales AS (
    SELECT * FROM diner_sales WHERE order_date IS NOT NULL
), joined AS (
    SELECT customer_id, min(join_date) AS join_date FROM diner_members WHERE join_date IS NOT NULL GROUP BY customer_id
), days AS (
    SELECT customer_id, CAST(day AS DATE) AS day,
           CASE WHEN join_date IS NULL THEN 'never' WHEN day < join_date THEN 'before' ELSE 'member' END AS phase
    FROM (SELECT DISTINCT customer_id FROM sales) LEFT JOIN joined USING (customer_id),
         (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day FROM sales)
), bought AS (
    SELECT customer_id, order_date AS day, count(*) AS items, sum(coalesce(price, 0)) AS amount
    FROM sales LEFT JOIN diner_menu USING (product_id) GROUP BY ALL
)
SELECT phase, count(DISTINCT customer_id) AS customers, count(*) AS customer_days, count(items) AS visits,
       CAST(coalesce(sum(items), 0) AS BIGINT) AS items, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount,
       coalesce(sum(amount), 0)::DOUBLE / nullif(count(items), 0) AS amount_per_visit,
       30.0::DOUBLE * count(items) / count(*) AS visits_per_30_days
FROM days LEFT JOIN bought USING (customer_id, day) GROUP BY phase
