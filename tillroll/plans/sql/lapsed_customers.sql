WITH days AS (
    SELECT DISTINCT lower(trim(customer_id, ' ')) AS customer_code, order_date
    FROM diner_sales WHERE order_date IS NOT NULL
),
gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_code ORDER BY order_date) AS gap FROM days
),
customers AS (
    SELECT customer_code, count(*) AS visits, max(order_date) AS last_visit, median(gap)::DOUBLE AS usual_gap_days
    FROM gaps GROUP BY customer_code
)
SELECT *, ((SELECT max(order_date) FROM diner_sales) - last_visit)::INTEGER AS days_away
FROM customers
WHERE visits >= 4 AND (SELECT max(order_date) FROM diner_sales) - last_visit > 3 * usual_gap_days
