-- Hand-set risk score from three rules; the flag is 1 when any rule fires.
SELECT txn_id,
       0.01 + CASE WHEN transaction_amount > 500 THEN 0.1 ELSE 0.0 END
            + CASE WHEN account_age_days < 90 THEN 0.05 ELSE 0.0 END
            + CASE WHEN num_transactions_today > 10 THEN 0.03 ELSE 0.0 END AS risk_score,
       CASE WHEN coalesce(transaction_amount > 500, false) OR coalesce(account_age_days < 90, false)
                 OR coalesce(num_transactions_today > 10, false) THEN 1 ELSE 0 END AS rule_flag
FROM fraud_txn
