-- Litres per day over all four channels in the date range.
SELECT sale_date,
       coalesce(CAST(SUM(CAST(total_litres AS DECIMAL(38, 6))) AS DOUBLE), 0) AS total_litres
FROM sales_detail
GROUP BY 1
