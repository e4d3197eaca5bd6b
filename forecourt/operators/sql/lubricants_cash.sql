-- Cash sales of non-fuel, non-battery products entered in the five years up to as_of.
SELECT created_at, product, amount
FROM cash_sale
WHERE product IS NOT NULL
  AND product NOT LIKE '%PETROL%' AND product NOT LIKE '%DIESEL%' AND product NOT LIKE '%BATT%'
  AND created_at BETWEEN CAST(DATE '$as_of' - INTERVAL 60 MONTH AS TIMESTAMP)
                     AND CAST(DATE '$as_of' AS TIMESTAMP)
