-- The five fraud rows with the smallest txn_id.
SELECT * FROM fraud_txn ORDER BY txn_id LIMIT 5
