-- Card rows repeating the previous row of the same sale key within 120 seconds.
WITH r AS (
  SELECT id, created_at, service_station_id, pan, product, amount, litres,
         lag(created_at) OVER w AS prev_ts, lag(id) OVER w AS prev_id
  FROM card_transaction
  WHERE created_at IS NOT NULL AND id IS NOT NULL
  WINDOW w AS (PARTITION BY service_station_id, pan, product, amount, litres
               ORDER BY created_at, id)
)
SELECT id, created_at, service_station_id, pan, product, amount / 100 AS amount,
       CAST(litres AS DOUBLE) AS litres, prev_id AS original_id,
       prev_ts AS original_created_at,
       CAST(epoch_us(created_at) - epoch_us(prev_ts) AS DOUBLE) / 1e6 AS seconds_after
FROM r
WHERE prev_ts IS NOT NULL AND epoch_us(created_at) - epoch_us(prev_ts) <= 120000000
