-- Coupon pump price against the mean competitor price of the same day, site and product.
WITH comp AS (
  SELECT date, upper(trim(site)) AS s, upper(trim(product)) AS p,
         CAST(SUM(competitor_price) AS DOUBLE) / COUNT(competitor_price) AS competitor_price
  FROM price_comparisons
  WHERE competitor_price IS NOT NULL AND date BETWEEN DATE '$lo' AND DATE '$as_of'
  GROUP BY 1, 2, 3
)
SELECT c.sale_date, c.service_station_id, c.service_station_name, c.product,
       c.avg_price AS own_price, m.competitor_price, c.avg_price - m.competitor_price AS gap
FROM coupon_sales c
JOIN comp m ON c.sale_date = m.date AND upper(trim(c.service_station_name)) = m.s
           AND upper(trim(c.product)) = m.p
