-- Ten stations with the most litres per channel, ties at the cut kept.
SELECT channel, service_station_id, total_litres, CAST(rnk AS INTEGER) AS rank
FROM (
  SELECT *, rank() OVER (PARTITION BY channel ORDER BY total_litres DESC NULLS LAST) AS rnk
  FROM (SELECT channel, service_station_id,
               CAST(SUM(CAST(total_litres AS DECIMAL(38, 6))) AS DOUBLE) AS total_litres
        FROM fuel_sales GROUP BY 1, 2)
)
WHERE rnk <= 10
