-- Department demand with one column per weekday, to spot weekday or weekend skew.
-- The total includes lines whose weekday is missing or out of range.
WITH daily AS (
    SELECT department_id, order_dow, count(*) AS lines
    FROM fact_order_items
    JOIN fact_orders USING (order_id)
    JOIN dim_products USING (product_id)
    GROUP BY department_id, order_dow
)
SELECT department_name,
       sum(if(order_dow = 0, lines, 0)) AS sun,
       sum(if(order_dow = 1, lines, 0)) AS mon,
       sum(if(order_dow = 2, lines, 0)) AS tue,
       sum(if(order_dow = 3, lines, 0)) AS wed,
       sum(if(order_dow = 4, lines, 0)) AS thu,
       sum(if(order_dow = 5, lines, 0)) AS fri,
       sum(if(order_dow = 6, lines, 0)) AS sat,
       sum(lines) AS total_demand
FROM daily
JOIN dim_departments USING (department_id)
GROUP BY department_name
ORDER BY total_demand DESC, department_name;
