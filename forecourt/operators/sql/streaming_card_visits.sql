WITH sales AS (
    SELECT pan, service_station_id, created_at, litres, amount,
           lag(created_at) OVER (PARTITION BY pan, service_station_id ORDER BY created_at) AS sale_before
    FROM card_transaction
    WHERE deleted = 0 AND debit_txn = 1 AND pan IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN created_at <= sale_before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY pan, service_station_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS visit
    FROM sales
)
SELECT pan, service_station_id, min(created_at) AS visit_start, max(created_at) AS visit_end,
       count(*) AS transactions, CAST(sum(litres) AS DOUBLE) AS litres, CAST(sum(amount) AS DOUBLE) / 100 AS amount
FROM numbered
GROUP BY pan, service_station_id, visit
