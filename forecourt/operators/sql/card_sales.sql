-- Daily card sales per station and product over the look-back, undeleted debit rows.
SELECT CAST(created_at AS DATE) AS sale_date,
       service_station_id,
       service_station AS service_station_name,
       product,
       CAST(SUM(litres) AS DOUBLE) AS total_litres,
       SUM(amount) / 100 AS total_amount,
       AVG(unit_price) / 100 AS avg_price
FROM card_transaction
WHERE deleted = 0
  AND debit_txn = 1
  AND created_at BETWEEN CAST(DATE '$lo' AS TIMESTAMP) AND CAST(DATE '$as_of' AS TIMESTAMP)
GROUP BY 1, 2, 3, 4
