WITH join_dates AS (
    SELECT customer_id, min(join_date) AS join_date FROM diner_members
    WHERE join_date IS NOT NULL GROUP BY customer_id
),
ledger AS (
    SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price,
           CASE WHEN j.join_date IS NOT NULL AND s.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
    FROM diner_sales s LEFT JOIN diner_menu m USING (product_id) LEFT JOIN join_dates j USING (customer_id)
),
dated AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM ledger)
SELECT CASE WHEN g = '' THEN 'all' ELSE g END AS grouped_by, month, product_name, member, items, customers, amount
FROM (
    SELECT concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END,
                          CASE WHEN grouping(product_name) = 0 THEN 'product' END,
                          CASE WHEN grouping(member) = 0 THEN 'member' END) AS g,
           month, product_name, member, count(*) AS items, count(DISTINCT customer_id) AS customers,
           coalesce(sum(price), 0)::BIGINT AS amount
    FROM dated GROUP BY CUBE (month, product_name, member)
)
