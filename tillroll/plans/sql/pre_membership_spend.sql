WITH join_dates AS (
    SELECT customer_id, min(join_date) AS join_date FROM diner_members
    WHERE join_date IS NOT NULL GROUP BY customer_id
)
SELECT s.customer_id, count(*) AS total_items, CAST(sum(m.price) AS BIGINT) AS total_amount_spent
FROM diner_sales s JOIN join_dates j USING (customer_id) JOIN diner_menu m USING (product_id)
WHERE s.order_date < j.join_date
GROUP BY s.customer_id
