-- Daily swipe sales per site and product since lo, types containing SWIPE in that case.
WITH g AS (
  SELECT CAST(created_at AS DATE) AS sale_date, site, product,
         CAST(SUM(litres) AS HUGEINT) AS l, CAST(SUM(amount) AS HUGEINT) AS a
  FROM swipe_transaction
  WHERE type LIKE '%SWIPE%' AND created_at >= CAST(DATE '$lo' AS TIMESTAMP)
  GROUP BY 1, 2, 3
), q AS (SELECT *, a * 100 AS n, l AS d FROM g)
SELECT sale_date, site AS site_id, site AS site_name, product,
       l / 100 AS total_litres,
       a / 100 AS total_amount,
       CASE WHEN d = 0 THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE)
       END AS avg_price
FROM q
