-- Stock change between readings of a station and fuel, and the litres sold after the one through the other.
WITH kinds AS (
    SELECT * FROM (VALUES ('DIESEL', 'PETROL'), ('PETROL', 'DIESEL')) AS k(fuel, other)
), stock AS (
    SELECT date, upper(trim(service_station)) AS service_station, fuel AS product,
           SUM(CAST(closing_stock_litres AS DECIMAL(30, 6))) AS litres
    FROM closing_stock JOIN kinds ON contains(upper(product), fuel) AND NOT contains(upper(product), other)
    WHERE date < DATE '$as_of' AND service_station IS NOT NULL
    GROUP BY 1, 2, 3 HAVING SUM(closing_stock_litres) IS NOT NULL
), readings AS (
    SELECT a.*, (SELECT MAX(b.date) FROM stock b WHERE b.service_station = a.service_station
                 AND b.product = a.product AND b.date < a.date) AS previous_date
    FROM stock a
), sold AS (
    SELECT r.date, r.service_station, r.product, SUM(CAST(s.total_litres AS DECIMAL(30, 6))) AS litres
    FROM readings r JOIN fuel_sales s ON upper(trim(s.site_name)) = r.service_station
         AND s.sale_date > r.previous_date AND s.sale_date <= r.date
    JOIN kinds k ON k.fuel = r.product AND contains(upper(s.product), k.fuel) AND NOT contains(upper(s.product), k.other)
    GROUP BY 1, 2, 3
)
SELECT r.date, r.service_station, r.product, r.previous_date, CAST(r.litres AS DOUBLE) AS stock_litres,
       CAST(r.litres - p.litres AS DOUBLE) AS stock_change, CAST(coalesce(s.litres, 0) AS DOUBLE) AS sold_litres,
       CAST(r.litres - p.litres + coalesce(s.litres, 0) AS DOUBLE) AS unexplained_litres
FROM readings r
JOIN stock p ON p.date = r.previous_date AND p.service_station = r.service_station AND p.product = r.product
LEFT JOIN sold s ON s.date = r.date AND s.service_station = r.service_station AND s.product = r.product
