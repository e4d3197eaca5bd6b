-- Monthly roll-up of the company fuel report per company name.
SELECT CAST(date_trunc('month', date) AS DATE) AS month, company_name,
       CAST(SUM(CAST(diesel_usd_amount AS DECIMAL(38, 2))) AS DOUBLE) AS diesel_usd_amount,
       CAST(SUM(CAST(diesel_usd_litres AS DECIMAL(38, 6))) AS DOUBLE) AS diesel_usd_litres,
       CAST(SUM(CAST(diesel_litres_amount AS DECIMAL(38, 2))) AS DOUBLE) AS diesel_litres_amount,
       CAST(SUM(CAST(diesel_litres_litres AS DECIMAL(38, 6))) AS DOUBLE) AS diesel_litres_litres,
       CAST(SUM(CAST(petrol_usd_amount AS DECIMAL(38, 2))) AS DOUBLE) AS petrol_usd_amount,
       CAST(SUM(CAST(petrol_usd_litres AS DECIMAL(38, 6))) AS DOUBLE) AS petrol_usd_litres,
       CAST(SUM(CAST(petrol_litres_amount AS DECIMAL(38, 2))) AS DOUBLE) AS petrol_litres_amount,
       CAST(SUM(CAST(petrol_litres_litres AS DECIMAL(38, 6))) AS DOUBLE) AS petrol_litres_litres
FROM company_fuel
GROUP BY 1, 2
