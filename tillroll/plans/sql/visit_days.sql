SELECT customer_id, count(DISTINCT order_date) AS total_visiting_days FROM diner_sales GROUP BY customer_id
