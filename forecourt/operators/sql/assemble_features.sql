-- Seven features as doubles in fixed order, with the label, for complete rows.
SELECT f.txn_id,
       [CAST(f.transaction_amount AS DOUBLE), CAST(f.account_age_days AS DOUBLE),
        CAST(f.num_transactions_today AS DOUBLE), CAST(f.avg_transaction_amount AS DOUBLE),
        CAST(f.time_since_last_transaction AS DOUBLE), CAST(e.merchant_category_encoded AS DOUBLE),
        CAST(f.weekend_transaction AS DOUBLE)] AS features,
       CAST(f.is_fraud AS INTEGER) AS is_fraud
FROM fraud_txn f JOIN encode_merchant_category e USING (txn_id)
WHERE f.transaction_amount IS NOT NULL AND f.account_age_days IS NOT NULL
  AND f.num_transactions_today IS NOT NULL AND f.avg_transaction_amount IS NOT NULL
  AND f.time_since_last_transaction IS NOT NULL AND f.weekend_transaction IS NOT NULL
  AND f.is_fraud IS NOT NULL
