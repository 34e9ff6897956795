-- Orders per hour of day and their share, for staffing and delivery planning. Orders without lines count too.
WITH hourly AS (
    SELECT order_hour, count(*) AS total_orders
    FROM fact_orders
    GROUP BY order_hour
)
SELECT *, round(100D * total_orders / (SELECT count(*) FROM fact_orders), 2) AS pct_of_total
FROM hourly
ORDER BY order_hour NULLS LAST;
