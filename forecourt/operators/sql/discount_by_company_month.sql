-- Monthly discount, amount and litres per company name over discounted card sales.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, name,
       COUNT(*) AS transactions,
       coalesce(CAST(SUM(CAST(discount AS DECIMAL(38, 2))) AS DOUBLE), 0) AS total_discount,
       coalesce(CAST(SUM(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE), 0) AS total_amount,
       coalesce(CAST(SUM(CAST(litres AS DECIMAL(38, 6))) AS DOUBLE), 0) AS total_litres
FROM discounted_transactions
GROUP BY 1, 2
