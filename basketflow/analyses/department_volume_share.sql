-- Each department's share of all items sold.
-- The divisor includes lines of unknown products, so the shares can add up to less than 100.
WITH product_sales AS (
    SELECT product_id, count(order_id) AS lines
    FROM fact_order_items
    GROUP BY product_id
),
department_sales AS (
    SELECT department_name, sum(lines) AS item_volume
    FROM product_sales
    JOIN dim_products USING (product_id)
    JOIN dim_departments USING (department_id)
    GROUP BY department_name
)
SELECT *, round(100D * item_volume / (SELECT count(*) FROM fact_order_items), 2) AS volume_share_pct
FROM department_sales
ORDER BY item_volume DESC, department_name;
