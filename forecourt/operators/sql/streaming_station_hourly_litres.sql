-- Litres and transactions per station and hour over undeleted card rows.
SELECT date_trunc('hour', created_at) AS hour_start, service_station_id,
       CAST(SUM(litres) AS DOUBLE) AS litres, COUNT(*) AS transactions
FROM card_transaction
WHERE deleted = 0
GROUP BY 1, 2
