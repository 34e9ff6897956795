-- Which departments are bought again most: the share of repeat purchases in each.
-- Lines are summed per product before any join, so a best-seller reaches the join as one row.
WITH product_sales AS (
    SELECT product_id, count(*) AS lines, sum(is_reordered) AS reorders
    FROM fact_order_items
    GROUP BY product_id
)
SELECT department_name,
       sum(lines) AS total_item_orders,
       sum(reorders) AS total_reorders,
       round(100D * sum(reorders) / sum(lines), 2) AS reorder_rate_pct
FROM product_sales
JOIN dim_products USING (product_id)
JOIN dim_departments USING (department_id)
GROUP BY department_name
ORDER BY reorder_rate_pct DESC, department_name;
