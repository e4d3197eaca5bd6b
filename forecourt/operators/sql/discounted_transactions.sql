-- Discounted card transactions in the look-back with company and card-holder names.
SELECT t.created_at, c.name, k.first_name, t.description,
       t.amount / 100 AS amount,
       t.discount / 100 AS discount,
       t.discount_type,
       CAST(t.litres AS DOUBLE) AS litres,
       t.pan,
       t.unit_price / 100 AS unit_price,
       CAST(t.discount_litre AS DOUBLE) / 100 AS discount_litre
FROM card_transaction t
LEFT JOIN company c ON t.company_id = c.id
LEFT JOIN card_customer k ON t.customer_id = k.id
WHERE t.created_at BETWEEN CAST(DATE '$lo' AS TIMESTAMP) AND CAST(DATE '$as_of' AS TIMESTAMP)
  AND t.tid IS NOT NULL
  AND CAST(t.discount_litre AS VARCHAR) NOT LIKE '%0.00%'
