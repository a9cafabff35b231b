SELECT m.product_name, count(*) AS total_count
FROM diner_sales s JOIN diner_menu m USING (product_id)
GROUP BY m.product_name
ORDER BY total_count DESC, m.product_name COLLATE "C"
LIMIT 1
