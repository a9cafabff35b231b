WITH join_dates AS (
    SELECT customer_id, min(join_date) AS join_date FROM diner_members
    WHERE join_date IS NOT NULL GROUP BY customer_id
),
ledger AS (
    SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price,
           CASE WHEN j.join_date IS NOT NULL AND s.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
    FROM diner_sales s LEFT JOIN diner_menu m USING (product_id) LEFT JOIN join_dates j USING (customer_id)
)
SELECT * FROM ledger
