WITH spelled AS (
    SELECT customer_id, 1 AS sale, order_date, NULL::DATE AS join_date FROM diner_sales
    UNION ALL
    SELECT customer_id, 0, NULL, join_date FROM diner_members
)
SELECT lower(trim(customer_id, ' ')) AS customer_code, count(DISTINCT customer_id) AS spellings,
       CAST(sum(sale) AS BIGINT) AS sales_rows, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, min(join_date) AS join_date
FROM spelled GROUP BY 1
