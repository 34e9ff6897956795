-- When each department peaks: its lines per hour of day.
WITH hourly AS (
    SELECT department_id, order_hour, count(*) AS lines
    FROM fact_order_items
    JOIN fact_orders USING (order_id)
    JOIN dim_products USING (product_id)
    GROUP BY department_id, order_hour
)
SELECT department_name, order_hour, sum(lines) AS hourly_orders
FROM hourly
JOIN dim_departments USING (department_id)
GROUP BY department_name, order_hour
ORDER BY department_name, order_hour NULLS LAST;
