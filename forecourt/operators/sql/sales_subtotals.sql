-- Conformed sales with every subtotal by channel, station, product and month.
SELECT concat_ws(',', CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(service_station_id) = 0 THEN 'service_station_id' END,
                 CASE WHEN grouping(product) = 0 THEN 'product' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       channel, service_station_id, product, month,
       CAST(SUM(CAST(total_litres AS DECIMAL(30, 6))) AS DOUBLE) AS total_litres,
       CAST(SUM(CAST(total_amount AS DECIMAL(30, 2))) AS DOUBLE) AS total_amount,
       COUNT(*) AS report_rows
FROM (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM fuel_sales)
GROUP BY CUBE (channel, service_station_id, product, month)
