-- Zero-based alphabetical code of the merchant category; NULL gives -1.
WITH d AS (SELECT merchant_category AS v,
                  CAST(row_number() OVER (ORDER BY merchant_category) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT merchant_category FROM fraud_txn WHERE merchant_category IS NOT NULL))
SELECT f.txn_id, f.merchant_category, CAST(coalesce(d.code, -1) AS INTEGER) AS merchant_category_encoded
FROM fraud_txn f LEFT JOIN d ON f.merchant_category = d.v
