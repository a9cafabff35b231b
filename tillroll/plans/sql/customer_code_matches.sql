WITH coded AS (SELECT lower(trim(customer_id, ' ')) AS code, order_date FROM diner_sales),
codes AS (SELECT code, count(*) AS n FROM coded GROUP BY code),
days AS (SELECT DISTINCT code, order_date FROM coded WHERE order_date IS NOT NULL)
SELECT a.code AS customer_code, a.n AS sales_rows, b.code AS likely_code, b.n AS likely_sales_rows,
       (SELECT count(*) FROM days d JOIN days e USING (order_date) WHERE d.code = a.code AND e.code = b.code) AS shared_days
FROM codes a JOIN codes b ON b.n >= 20 * a.n AND levenshtein(a.code, b.code) = 1
WHERE a.code NOT IN (SELECT lower(trim(customer_id, ' ')) FROM diner_members)
