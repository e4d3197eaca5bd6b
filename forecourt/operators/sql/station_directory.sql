-- Station names without outer blanks, in upper case, with their most frequent id.
WITH names AS (
    SELECT 'card' AS source, service_station AS spelled, service_station_id AS id FROM card_transaction
    UNION ALL SELECT 'coupon', service_station_name, service_station_id FROM coupon_transaction
    UNION ALL SELECT 'cash', service_station, service_stationid FROM cash_sale
    UNION ALL SELECT 'swipe', site, NULL FROM swipe_transaction
    UNION ALL SELECT 'stock', service_station, NULL FROM site_stock
    UNION ALL SELECT 'price', site, NULL FROM price_comparisons
), stations AS (
    SELECT *, upper(trim(spelled)) AS station_name FROM names WHERE trim(spelled) <> ''
), ids AS (
    SELECT station_name, id, row_number() OVER (PARTITION BY station_name ORDER BY COUNT(*) DESC, id) AS place
    FROM stations WHERE id IS NOT NULL GROUP BY station_name, id
)
SELECT s.station_name, any_value(i.id) AS service_station_id, COUNT(DISTINCT s.id) AS ids,
       COUNT(DISTINCT s.spelled) AS spellings, CAST(COUNT(DISTINCT s.source) AS INTEGER) AS sources
FROM stations s LEFT JOIN ids i ON i.station_name = s.station_name AND i.place = 1
GROUP BY s.station_name
