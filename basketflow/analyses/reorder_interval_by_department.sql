-- Mean and median days between orders, by the department bought from. An order weighs as much as its lines.
-- The exact median is read off a histogram of the gaps, so no task ever holds a department's lines.
WITH histogram AS (
    SELECT department_name, days_since_prior AS gap, count(*) AS lines
    FROM fact_order_items
    JOIN fact_orders USING (order_id)
    JOIN dim_products USING (product_id)
    JOIN dim_departments USING (department_id)
    WHERE days_since_prior IS NOT NULL
    GROUP BY department_name, days_since_prior
),
cumulative AS (
    SELECT *,
           sum(lines) OVER (PARTITION BY department_name ORDER BY gap) AS lines_so_far,
           sum(lines) OVER (PARTITION BY department_name) AS all_lines
    FROM histogram
)
SELECT department_name,
       round(sum(gap * lines) / sum(lines), 2) AS avg_days_between_orders,
       round((min(gap) FILTER (WHERE 2 * lines_so_far >= all_lines)
              + min(gap) FILTER (WHERE 2 * lines_so_far > all_lines)) / 2, 2) AS median_days_between_orders
FROM cumulative
GROUP BY department_name
ORDER BY avg_days_between_orders, department_name;
