WITH visits AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM diner_sales WHERE order_date IS NOT NULL
), firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM visits GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month
), months AS (
    SELECT cohort_month, cohort_customers,
           unnest(range(0, 1 + date_diff('month', cohort_month, (SELECT max(month) FROM visits)))) AS months_later
    FROM sizes
)
SELECT cohort_month, CAST(months_later AS INTEGER) AS months_later, cohort_customers,
       count(v.month) AS active_customers, 100.0::DOUBLE * count(v.month) / cohort_customers AS retention_pct
FROM months JOIN firsts f USING (cohort_month)
LEFT JOIN visits v ON v.customer_id IS NOT DISTINCT FROM f.customer_id
    AND date_diff('month', cohort_month, v.month) = months_later
GROUP BY cohort_month, months_later, cohort_customers
