-- Daily cash sales per site and product since lo; price is a rounded ratio of sums, in cents.
WITH g AS (
  SELECT CAST(transacted_at AS DATE) AS sale_date,
         service_stationid AS site_id,
         service_station AS site_name,
         product,
         SUM(litres) AS l,
         CAST(SUM(amount) AS HUGEINT) AS a
  FROM cash_sale
  WHERE transacted_at >= CAST(DATE '$lo' AS TIMESTAMP)
  GROUP BY 1, 2, 3, 4
), q AS (
  SELECT *, a * 100000000 AS n, CAST(l * 1000000 AS HUGEINT) AS d FROM g
)
SELECT sale_date, site_id, site_name, product,
       CAST(l AS DOUBLE) AS total_litres,
       a / 100 AS total_amount,
       CASE WHEN d = 0 THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE)
       END AS avg_price
FROM q
