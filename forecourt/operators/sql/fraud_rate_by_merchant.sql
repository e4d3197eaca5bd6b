-- Mean fraud label per non-NULL merchant category.
SELECT merchant_category, AVG(is_fraud) AS fraud_rate
FROM fraud_txn WHERE merchant_category IS NOT NULL GROUP BY 1
