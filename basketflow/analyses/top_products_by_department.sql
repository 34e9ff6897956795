-- The three best-selling product names in each department. Ties share a rank, and equal names count together.
-- Spark applies the rank filter before the shuffle too, so no task sorts a whole department's catalogue.
WITH product_sales AS (
    SELECT product_id, count(order_id) AS lines
    FROM fact_order_items
    GROUP BY product_id
),
name_sales AS (
    SELECT department_id, product_name, sum(lines) AS order_count
    FROM product_sales
    JOIN dim_products USING (product_id)
    GROUP BY department_id, product_name
),
standings AS (
    SELECT *, dense_rank() OVER (PARTITION BY department_id ORDER BY order_count DESC) AS rank
    FROM name_sales
)
SELECT department_id, department_name, product_name, order_count, rank
FROM standings
JOIN dim_departments USING (department_id)
WHERE rank <= 3
ORDER BY department_name, rank, department_id, product_name;
