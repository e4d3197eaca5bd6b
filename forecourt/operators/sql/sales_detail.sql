-- The stacked channels without the channel tag.
SELECT sale_date, service_station_id, service_station_name, site_id, site_name,
       product, total_litres, total_amount, avg_price
FROM combined_channels
