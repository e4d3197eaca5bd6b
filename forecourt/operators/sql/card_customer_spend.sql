-- Spend, litres and discount per card holder over the look-back.
SELECT t.customer_id, k.first_name, t.transactions, t.total_amount, t.total_litres,
       t.total_discount
FROM (
  SELECT customer_id, COUNT(*) AS transactions, SUM(amount) / 100 AS total_amount,
         CAST(SUM(litres) AS DOUBLE) AS total_litres, SUM(discount) / 100 AS total_discount
  FROM card_transaction
  WHERE deleted = 0 AND debit_txn = 1 AND customer_id IS NOT NULL
    AND created_at BETWEEN CAST(DATE '$lo' AS TIMESTAMP) AND CAST(DATE '$as_of' AS TIMESTAMP)
  GROUP BY 1
) t
LEFT JOIN card_customer k ON t.customer_id = k.id
