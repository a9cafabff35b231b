WITH names AS (
    SELECT product_id, min(product_name) AS product_name FROM diner_menu GROUP BY product_id
), bought AS (
    SELECT DISTINCT customer_id, product_id FROM diner_sales JOIN names USING (product_id)
), buyers AS (
    SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), alike AS (
    SELECT a.product_id AS one, b.product_id AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
    GROUP BY ALL
), scores AS (
    SELECT customer_id, other AS product_id, round(sum(likeness), 6) AS score
    FROM bought JOIN alike ON product_id = one
    WHERE customer_id IN (SELECT customer_id FROM diner_members WHERE join_date IS NOT NULL)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS suggestion_rank
    FROM scores ANTI JOIN bought USING (customer_id, product_id) WHERE score > 0
)
SELECT customer_id, CAST(suggestion_rank AS INTEGER) AS suggestion_rank, product_id, product_name, score
FROM ranked JOIN names USING (product_id) WHERE suggestion_rank <= 3
