-- Litres and amount per year and product over the conformed sales table.
SELECT year, product,
       CAST(SUM(CAST(total_litres AS DECIMAL(38, 6))) AS DOUBLE) AS total_litres,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_amount
FROM fuel_sales
WHERE product IS NOT NULL
GROUP BY 1, 2
