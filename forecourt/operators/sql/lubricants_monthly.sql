-- Monthly non-fuel sales from cash (cents) and card (units), kept apart.
SELECT month,
       CAST(SUM(cash_row) AS BIGINT) AS cash_rows,
       CAST(coalesce(SUM(cash_cents), 0) AS BIGINT) AS cash_amount_cents,
       CAST(SUM(card_row) AS BIGINT) AS card_rows,
       coalesce(CAST(SUM(CAST(card_amount AS DECIMAL(38, 2))) AS DOUBLE), 0) AS card_amount
FROM (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, 1 AS cash_row,
         amount AS cash_cents, 0 AS card_row, CAST(NULL AS DOUBLE) AS card_amount
  FROM lubricants_cash
  UNION ALL
  SELECT CAST(date_trunc('month', created_at) AS DATE), 0, CAST(NULL AS BIGINT), 1, amount
  FROM lubricants_card
)
GROUP BY 1
