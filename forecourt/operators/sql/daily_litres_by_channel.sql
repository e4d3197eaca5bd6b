-- Litres per day and channel over the date range.
SELECT sale_date, channel,
       coalesce(CAST(SUM(CAST(total_litres AS DECIMAL(38, 6))) AS DOUBLE), 0) AS total_litres
FROM combined_channels
GROUP BY 1, 2
