-- Conformed sales table: one station id (text) and name, upper-case channel, year.
SELECT sale_date, CAST(service_station_id AS VARCHAR) AS service_station_id,
       service_station_name AS site_name, product, total_litres, total_amount, avg_price,
       'COUPON' AS channel, CAST(year(sale_date) AS INTEGER) AS year
FROM coupon_sales
UNION ALL
SELECT sale_date, CAST(service_station_id AS VARCHAR), service_station_name, product,
       total_litres, total_amount, avg_price, 'CARD', CAST(year(sale_date) AS INTEGER)
FROM card_sales
UNION ALL
SELECT sale_date, CAST(site_id AS VARCHAR), site_name, product,
       total_litres, total_amount, avg_price, 'CASH', CAST(year(sale_date) AS INTEGER)
FROM cash_sales
UNION ALL
SELECT sale_date, site_id, site_name, product,
       total_litres, total_amount, avg_price, 'SWIPE', CAST(year(sale_date) AS INTEGER)
FROM swipe_sales
