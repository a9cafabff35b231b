SELECT row_number() OVER (ORDER BY order_time NULLS LAST, order_id NULLS LAST, customer_id NULLS LAST,
                          pizza_id NULLS LAST, exclusions NULLS LAST, extras NULLS LAST) AS unique_row_id,
       *
FROM customer_orders
