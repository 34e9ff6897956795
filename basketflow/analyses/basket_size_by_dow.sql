-- Average items per order on each day of the week, over the orders that have lines.
-- Lines are counted per order before the join, which then moves one row per order.
WITH baskets AS (
    SELECT order_id, count(product_id) AS items
    FROM fact_order_items
    GROUP BY order_id
),
weekdays AS (
    SELECT order_dow, count(DISTINCT order_id) AS total_orders, sum(items) AS total_items
    FROM baskets
    JOIN fact_orders USING (order_id)
    GROUP BY order_dow
)
SELECT order_dow,
       get(array('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'), order_dow) AS day_name,
       total_orders,
       total_items,
       round(total_items / total_orders, 2) AS avg_basket_size
FROM weekdays
ORDER BY order_dow NULLS LAST;
