-- Name, Spark type name and non-NULL count of each fraud_txn column, with the row count.
SELECT * FROM (VALUES
  (1, 'txn_id', 'bigint', (SELECT COUNT(txn_id) FROM fraud_txn)),
  (2, 'transaction_amount', 'double', (SELECT COUNT(transaction_amount) FROM fraud_txn)),
  (3, 'account_age_days', 'bigint', (SELECT COUNT(account_age_days) FROM fraud_txn)),
  (4, 'num_transactions_today', 'bigint', (SELECT COUNT(num_transactions_today) FROM fraud_txn)),
  (5, 'avg_transaction_amount', 'double', (SELECT COUNT(avg_transaction_amount) FROM fraud_txn)),
  (6, 'time_since_last_transaction', 'double', (SELECT COUNT(time_since_last_transaction) FROM fraud_txn)),
  (7, 'merchant_category', 'string', (SELECT COUNT(merchant_category) FROM fraud_txn)),
  (8, 'weekend_transaction', 'int', (SELECT COUNT(weekend_transaction) FROM fraud_txn)),
  (9, 'is_fraud', 'int', (SELECT COUNT(is_fraud) FROM fraud_txn))
) AS p(position, column_name, data_type, non_null_count),
(SELECT COUNT(*) AS row_count FROM fraud_txn)
