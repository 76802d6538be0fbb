-- Date dimension: distinct UTC purchase dates with calendar attributes.
-- needs: clean_orders
SELECT strftime(d, '%Y-%m-%d') AS date_id, d AS full_date, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
       day(d) AS day, dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d
      FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL)
