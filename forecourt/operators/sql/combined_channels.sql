-- The four channel reports in the date range, stacked and tagged with their channel.
SELECT sale_date, service_station_id, service_station_name,
       CAST(NULL AS VARCHAR) AS site_id, CAST(NULL AS VARCHAR) AS site_name,
       product, total_litres, total_amount, avg_price, 'Coupon' AS channel
FROM coupon_sales WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'
UNION ALL
SELECT sale_date, service_station_id, service_station_name,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
       product, total_litres, total_amount, avg_price, 'Card'
FROM card_sales WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'
UNION ALL
SELECT sale_date, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
       CAST(site_id AS VARCHAR), site_name,
       product, total_litres, total_amount, avg_price, 'Cash'
FROM cash_sales WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'
UNION ALL
SELECT sale_date, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
       site_id, site_name,
       product, total_litres, total_amount, avg_price, 'Swipe'
FROM swipe_sales WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'
