-- Card sales of non-fuel products at a terminal in the five years up to as_of.
SELECT created_at, description, product, amount / 100 AS amount
FROM card_transaction
WHERE tid IS NOT NULL
  AND lower(description) LIKE '%sale%'
  AND product IS NOT NULL
  AND lower(product) NOT LIKE '%petrol%' AND lower(product) NOT LIKE '%diesel%'
  AND created_at BETWEEN CAST(DATE '$as_of' - INTERVAL 60 MONTH AS TIMESTAMP)
                     AND CAST(DATE '$as_of' AS TIMESTAMP)
