-- Litres, amount and distinct channels per station and day of the conformed table.
SELECT sale_date, service_station_id,
       CAST(SUM(CAST(total_litres AS DECIMAL(38, 6))) AS DOUBLE) AS total_litres,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_amount,
       CAST(COUNT(DISTINCT channel) AS INTEGER) AS channels
FROM fuel_sales
GROUP BY 1, 2
