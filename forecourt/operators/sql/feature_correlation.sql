-- Pearson correlation of every ordered pair of five features and the label.
SELECT 'transaction_amount' AS row_feature, 'transaction_amount' AS col_feature, CAST(CASE WHEN regr_sxx(CAST(transaction_amount AS DOUBLE), CAST(transaction_amount AS DOUBLE)) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'transaction_amount' AS row_feature, 'account_age_days' AS col_feature, CAST(regr_sxy(CAST(account_age_days AS DOUBLE), CAST(transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(account_age_days AS DOUBLE), CAST(transaction_amount AS DOUBLE)) * regr_syy(CAST(account_age_days AS DOUBLE), CAST(transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'transaction_amount' AS row_feature, 'num_transactions_today' AS col_feature, CAST(regr_sxy(CAST(num_transactions_today AS DOUBLE), CAST(transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(num_transactions_today AS DOUBLE), CAST(transaction_amount AS DOUBLE)) * regr_syy(CAST(num_transactions_today AS DOUBLE), CAST(transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'transaction_amount' AS row_feature, 'avg_transaction_amount' AS col_feature, CAST(regr_sxy(CAST(avg_transaction_amount AS DOUBLE), CAST(transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(avg_transaction_amount AS DOUBLE), CAST(transaction_amount AS DOUBLE)) * regr_syy(CAST(avg_transaction_amount AS DOUBLE), CAST(transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'transaction_amount' AS row_feature, 'time_since_last_transaction' AS col_feature, CAST(regr_sxy(CAST(time_since_last_transaction AS DOUBLE), CAST(transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(time_since_last_transaction AS DOUBLE), CAST(transaction_amount AS DOUBLE)) * regr_syy(CAST(time_since_last_transaction AS DOUBLE), CAST(transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'transaction_amount' AS row_feature, 'is_fraud' AS col_feature, CAST(regr_sxy(CAST(is_fraud AS DOUBLE), CAST(transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(is_fraud AS DOUBLE), CAST(transaction_amount AS DOUBLE)) * regr_syy(CAST(is_fraud AS DOUBLE), CAST(transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'account_age_days' AS row_feature, 'transaction_amount' AS col_feature, CAST(regr_sxy(CAST(transaction_amount AS DOUBLE), CAST(account_age_days AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(transaction_amount AS DOUBLE), CAST(account_age_days AS DOUBLE)) * regr_syy(CAST(transaction_amount AS DOUBLE), CAST(account_age_days AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'account_age_days' AS row_feature, 'account_age_days' AS col_feature, CAST(CASE WHEN regr_sxx(CAST(account_age_days AS DOUBLE), CAST(account_age_days AS DOUBLE)) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'account_age_days' AS row_feature, 'num_transactions_today' AS col_feature, CAST(regr_sxy(CAST(num_transactions_today AS DOUBLE), CAST(account_age_days AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(num_transactions_today AS DOUBLE), CAST(account_age_days AS DOUBLE)) * regr_syy(CAST(num_transactions_today AS DOUBLE), CAST(account_age_days AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'account_age_days' AS row_feature, 'avg_transaction_amount' AS col_feature, CAST(regr_sxy(CAST(avg_transaction_amount AS DOUBLE), CAST(account_age_days AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(avg_transaction_amount AS DOUBLE), CAST(account_age_days AS DOUBLE)) * regr_syy(CAST(avg_transaction_amount AS DOUBLE), CAST(account_age_days AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'account_age_days' AS row_feature, 'time_since_last_transaction' AS col_feature, CAST(regr_sxy(CAST(time_since_last_transaction AS DOUBLE), CAST(account_age_days AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(time_since_last_transaction AS DOUBLE), CAST(account_age_days AS DOUBLE)) * regr_syy(CAST(time_since_last_transaction AS DOUBLE), CAST(account_age_days AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'account_age_days' AS row_feature, 'is_fraud' AS col_feature, CAST(regr_sxy(CAST(is_fraud AS DOUBLE), CAST(account_age_days AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(is_fraud AS DOUBLE), CAST(account_age_days AS DOUBLE)) * regr_syy(CAST(is_fraud AS DOUBLE), CAST(account_age_days AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'num_transactions_today' AS row_feature, 'transaction_amount' AS col_feature, CAST(regr_sxy(CAST(transaction_amount AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(transaction_amount AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) * regr_syy(CAST(transaction_amount AS DOUBLE), CAST(num_transactions_today AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'num_transactions_today' AS row_feature, 'account_age_days' AS col_feature, CAST(regr_sxy(CAST(account_age_days AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(account_age_days AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) * regr_syy(CAST(account_age_days AS DOUBLE), CAST(num_transactions_today AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'num_transactions_today' AS row_feature, 'num_transactions_today' AS col_feature, CAST(CASE WHEN regr_sxx(CAST(num_transactions_today AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'num_transactions_today' AS row_feature, 'avg_transaction_amount' AS col_feature, CAST(regr_sxy(CAST(avg_transaction_amount AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(avg_transaction_amount AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) * regr_syy(CAST(avg_transaction_amount AS DOUBLE), CAST(num_transactions_today AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'num_transactions_today' AS row_feature, 'time_since_last_transaction' AS col_feature, CAST(regr_sxy(CAST(time_since_last_transaction AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(time_since_last_transaction AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) * regr_syy(CAST(time_since_last_transaction AS DOUBLE), CAST(num_transactions_today AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'num_transactions_today' AS row_feature, 'is_fraud' AS col_feature, CAST(regr_sxy(CAST(is_fraud AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(is_fraud AS DOUBLE), CAST(num_transactions_today AS DOUBLE)) * regr_syy(CAST(is_fraud AS DOUBLE), CAST(num_transactions_today AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'avg_transaction_amount' AS row_feature, 'transaction_amount' AS col_feature, CAST(regr_sxy(CAST(transaction_amount AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(transaction_amount AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) * regr_syy(CAST(transaction_amount AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'avg_transaction_amount' AS row_feature, 'account_age_days' AS col_feature, CAST(regr_sxy(CAST(account_age_days AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(account_age_days AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) * regr_syy(CAST(account_age_days AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'avg_transaction_amount' AS row_feature, 'num_transactions_today' AS col_feature, CAST(regr_sxy(CAST(num_transactions_today AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(num_transactions_today AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) * regr_syy(CAST(num_transactions_today AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'avg_transaction_amount' AS row_feature, 'avg_transaction_amount' AS col_feature, CAST(CASE WHEN regr_sxx(CAST(avg_transaction_amount AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'avg_transaction_amount' AS row_feature, 'time_since_last_transaction' AS col_feature, CAST(regr_sxy(CAST(time_since_last_transaction AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(time_since_last_transaction AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) * regr_syy(CAST(time_since_last_transaction AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'avg_transaction_amount' AS row_feature, 'is_fraud' AS col_feature, CAST(regr_sxy(CAST(is_fraud AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(is_fraud AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE)) * regr_syy(CAST(is_fraud AS DOUBLE), CAST(avg_transaction_amount AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'time_since_last_transaction' AS row_feature, 'transaction_amount' AS col_feature, CAST(regr_sxy(CAST(transaction_amount AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(transaction_amount AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) * regr_syy(CAST(transaction_amount AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'time_since_last_transaction' AS row_feature, 'account_age_days' AS col_feature, CAST(regr_sxy(CAST(account_age_days AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(account_age_days AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) * regr_syy(CAST(account_age_days AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'time_since_last_transaction' AS row_feature, 'num_transactions_today' AS col_feature, CAST(regr_sxy(CAST(num_transactions_today AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(num_transactions_today AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) * regr_syy(CAST(num_transactions_today AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'time_since_last_transaction' AS row_feature, 'avg_transaction_amount' AS col_feature, CAST(regr_sxy(CAST(avg_transaction_amount AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(avg_transaction_amount AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) * regr_syy(CAST(avg_transaction_amount AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'time_since_last_transaction' AS row_feature, 'time_since_last_transaction' AS col_feature, CAST(CASE WHEN regr_sxx(CAST(time_since_last_transaction AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'time_since_last_transaction' AS row_feature, 'is_fraud' AS col_feature, CAST(regr_sxy(CAST(is_fraud AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(is_fraud AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE)) * regr_syy(CAST(is_fraud AS DOUBLE), CAST(time_since_last_transaction AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'is_fraud' AS row_feature, 'transaction_amount' AS col_feature, CAST(regr_sxy(CAST(transaction_amount AS DOUBLE), CAST(is_fraud AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(transaction_amount AS DOUBLE), CAST(is_fraud AS DOUBLE)) * regr_syy(CAST(transaction_amount AS DOUBLE), CAST(is_fraud AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'is_fraud' AS row_feature, 'account_age_days' AS col_feature, CAST(regr_sxy(CAST(account_age_days AS DOUBLE), CAST(is_fraud AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(account_age_days AS DOUBLE), CAST(is_fraud AS DOUBLE)) * regr_syy(CAST(account_age_days AS DOUBLE), CAST(is_fraud AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'is_fraud' AS row_feature, 'num_transactions_today' AS col_feature, CAST(regr_sxy(CAST(num_transactions_today AS DOUBLE), CAST(is_fraud AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(num_transactions_today AS DOUBLE), CAST(is_fraud AS DOUBLE)) * regr_syy(CAST(num_transactions_today AS DOUBLE), CAST(is_fraud AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'is_fraud' AS row_feature, 'avg_transaction_amount' AS col_feature, CAST(regr_sxy(CAST(avg_transaction_amount AS DOUBLE), CAST(is_fraud AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(avg_transaction_amount AS DOUBLE), CAST(is_fraud AS DOUBLE)) * regr_syy(CAST(avg_transaction_amount AS DOUBLE), CAST(is_fraud AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'is_fraud' AS row_feature, 'time_since_last_transaction' AS col_feature, CAST(regr_sxy(CAST(time_since_last_transaction AS DOUBLE), CAST(is_fraud AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST(time_since_last_transaction AS DOUBLE), CAST(is_fraud AS DOUBLE)) * regr_syy(CAST(time_since_last_transaction AS DOUBLE), CAST(is_fraud AS DOUBLE))), 0) AS DOUBLE) AS correlation FROM fraud_txn
UNION ALL
SELECT 'is_fraud' AS row_feature, 'is_fraud' AS col_feature, CAST(CASE WHEN regr_sxx(CAST(is_fraud AS DOUBLE), CAST(is_fraud AS DOUBLE)) > 0 THEN 1.0 END AS DOUBLE) AS correlation FROM fraud_txn
