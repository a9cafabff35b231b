SELECT customer_id, order_date, product_id, product_name FROM (
  SELECT s.customer_id, s.order_date, s.product_id, m.product_name,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY s.order_date, s.product_id NULLS LAST) AS rn
  FROM diner_sales s LEFT JOIN diner_menu m USING (product_id)
  WHERE s.order_date IS NOT NULL
) WHERE rn = 1
