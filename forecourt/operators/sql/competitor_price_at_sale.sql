-- Card and coupon fuel sales with the mean competitor price of the latest day up to the sale.
WITH kinds AS (
    SELECT * FROM (VALUES ('DIESEL', 'PETROL'), ('PETROL', 'DIESEL')) AS k(fuel, other)
), sales AS (
    SELECT 'CARD' AS channel, id, created_at, product, service_station AS name, unit_price
    FROM card_transaction WHERE deleted = 0 AND debit_txn = 1
    UNION ALL
    SELECT 'COUPON', id, created_at, product, service_station_name, unit_price
    FROM coupon_transaction WHERE deleted = 0 AND contains(lower(response_description), 'success')
), fuels AS (
    SELECT channel, id, created_at, fuel, unit_price / 100 AS own_price, CAST(created_at AS DATE) AS day,
           coalesce(upper(trim(name)), '') AS station
    FROM sales JOIN kinds ON contains(upper(product), fuel) AND NOT contains(upper(product), other)
), prices AS (
    SELECT upper(trim(site)) AS station, fuel, date, CAST(SUM(competitor_price) AS DOUBLE) / COUNT(competitor_price) AS price
    FROM price_comparisons JOIN kinds ON contains(upper(product), fuel) AND NOT contains(upper(product), other)
    WHERE competitor_price IS NOT NULL AND trim(site) <> '' GROUP BY 1, 2, 3
)
SELECT channel, id, created_at, f.fuel, own_price, p.date AS price_date, p.price AS competitor_price
FROM fuels f ASOF LEFT JOIN prices p ON f.station = p.station AND f.fuel = p.fuel AND f.day >= p.date
