SELECT s.customer_id,
       CAST(sum(m.price * CASE WHEN m.product_name = 'nigiri set' THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM diner_sales s LEFT JOIN diner_menu m USING (product_id)
GROUP BY s.customer_id
