-- Count and percentage of rows per class.
SELECT is_fraud, COUNT(*) AS count,
       100.0 * COUNT(*) / (SELECT COUNT(*) FROM fraud_txn) AS percentage
FROM fraud_txn GROUP BY 1
