-- Monthly litres, amount and report rows per channel of the conformed table.
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, channel,
       coalesce(CAST(SUM(CAST(total_litres AS DECIMAL(38, 6))) AS DOUBLE), 0) AS total_litres,
       coalesce(CAST(SUM(CAST(total_amount AS DECIMAL(38, 2))) AS DOUBLE), 0) AS total_amount,
       COUNT(*) AS report_rows
FROM fuel_sales
GROUP BY 1, 2
