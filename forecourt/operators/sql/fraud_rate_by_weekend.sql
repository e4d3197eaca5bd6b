-- Mean fraud label per weekend flag.
SELECT weekend_transaction, AVG(is_fraud) AS fraud_rate
FROM fraud_txn WHERE weekend_transaction IS NOT NULL GROUP BY 1
