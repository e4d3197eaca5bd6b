-- Daily card fuel sales per company name in four overlapping product buckets.
WITH r AS (
  SELECT CAST(t.created_at AS DATE) AS date, c.name AS company_name, t.amount, t.litres,
         upper(t.product) LIKE '%USD DIESEL%'
           OR upper(t.product) IN ('CRIPPS DIESEL USD', 'GRANITESIDE DIESEL USD') AS b1,
         upper(t.product) LIKE '%DIESEL LITRES%' AS b2,
         upper(t.product) LIKE '%USD PETROL%' AS b3,
         upper(t.product) LIKE '%PETROL LITRES%' AS b4
  FROM card_transaction t
  JOIN company c ON t.company_id = c.id
  WHERE t.debit_txn = 1
    AND upper(rtrim(t.transaction_type)) = 'SALE'
    AND t.created_at BETWEEN CAST(DATE '$lo' AS TIMESTAMP) AND CAST(DATE '$as_of' AS TIMESTAMP)
)
SELECT date, company_name,
       SUM(CASE WHEN b1 THEN amount ELSE 0 END) / 100 AS diesel_usd_amount,
       CAST(SUM(CASE WHEN b1 THEN litres ELSE 0 END) AS DOUBLE) AS diesel_usd_litres,
       SUM(CASE WHEN b2 THEN amount ELSE 0 END) / 100 AS diesel_litres_amount,
       CAST(SUM(CASE WHEN b2 THEN litres ELSE 0 END) AS DOUBLE) AS diesel_litres_litres,
       SUM(CASE WHEN b3 THEN amount ELSE 0 END) / 100 AS petrol_usd_amount,
       CAST(SUM(CASE WHEN b3 THEN litres ELSE 0 END) AS DOUBLE) AS petrol_usd_litres,
       SUM(CASE WHEN b4 THEN amount ELSE 0 END) / 100 AS petrol_litres_amount,
       CAST(SUM(CASE WHEN b4 THEN litres ELSE 0 END) AS DOUBLE) AS petrol_litres_litres
FROM r
GROUP BY 1, 2
