-- Counts of actual against predicted class (rule flag), zero cells included.
WITH s AS (SELECT f.is_fraud AS actual, r.rule_flag AS predicted
           FROM fraud_txn f JOIN rule_risk_score r USING (txn_id)),
c AS (SELECT DISTINCT actual AS k FROM s UNION SELECT DISTINCT predicted FROM s)
SELECT CAST(a.k AS INTEGER) AS actual, CAST(p.k AS INTEGER) AS predicted,
       (SELECT COUNT(*) FROM s WHERE s.actual = a.k AND s.predicted = p.k) AS count
FROM c a, c p
