SELECT s.customer_id, CAST(sum(m.price) AS BIGINT) AS total_amount
FROM diner_sales s LEFT JOIN diner_menu m USING (product_id)
GROUP BY s.customer_id
