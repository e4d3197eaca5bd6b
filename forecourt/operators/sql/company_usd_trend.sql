-- Daily diesel and petrol USD-bucket amounts over all companies in the date range.
SELECT date,
       CAST(SUM(CAST(diesel_usd_amount AS DECIMAL(38, 2))) AS DOUBLE) AS diesel_usd_amount,
       CAST(SUM(CAST(petrol_usd_amount AS DECIMAL(38, 2))) AS DOUBLE) AS petrol_usd_amount
FROM company_fuel
WHERE date BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1
