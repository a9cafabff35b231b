WITH join_dates AS (
    SELECT customer_id, min(join_date) AS join_date FROM diner_members
    WHERE join_date IS NOT NULL GROUP BY customer_id
)
SELECT s.customer_id, s.order_date, s.product_id, m.product_name
FROM diner_sales s JOIN join_dates j USING (customer_id)
LEFT JOIN diner_menu m USING (product_id)
WHERE s.order_date > j.join_date
  AND s.order_date = (SELECT min(s2.order_date) FROM diner_sales s2
                      WHERE s2.customer_id = s.customer_id AND s2.order_date > j.join_date)
