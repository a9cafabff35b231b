SELECT customer_id, product_id, product_name, total_count FROM (
  SELECT c.*, m.product_name, max(total_count) OVER (PARTITION BY customer_id) AS best
  FROM (SELECT customer_id, product_id, count(*) AS total_count FROM diner_sales
        WHERE product_id IS NOT NULL GROUP BY ALL) c
  LEFT JOIN diner_menu m USING (product_id)
) WHERE total_count = best
