-- Sum of all tank readings per day, station and product over lo .. as_of.
SELECT date, service_station, product, CAST(SUM(amount) AS DOUBLE) AS closing_stock_litres
FROM site_stock
WHERE date BETWEEN DATE '$lo' AND DATE '$as_of'
GROUP BY 1, 2, 3
