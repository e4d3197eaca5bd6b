-- Share of rows where the rule flag equals the fraud label.
SELECT COUNT(*) AS rows, coalesce(SUM(CASE WHEN rule_flag = is_fraud THEN 1 ELSE 0 END), 0) AS correct,
       CAST(coalesce(SUM(CASE WHEN rule_flag = is_fraud THEN 1 ELSE 0 END), 0) AS DOUBLE) / NULLIF(COUNT(*), 0) AS accuracy
FROM rule_risk_score JOIN fraud_txn USING (txn_id)
