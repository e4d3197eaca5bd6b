-- Mean competitor price per day, site and product over lo .. as_of.
SELECT date, site, product,
       CAST(SUM(competitor_price) AS DOUBLE) / NULLIF(COUNT(competitor_price), 0) AS price
FROM price_comparisons
WHERE date BETWEEN DATE '$lo' AND DATE '$as_of'
GROUP BY 1, 2, 3
