-- Litres per channel, total litres and total revenue over the date range.
SELECT
  coalesce(CAST(SUM(CAST(CASE WHEN channel = 'Coupon' THEN total_litres END AS DECIMAL(38, 6))) AS DOUBLE), 0) AS coupon_litres,
  coalesce(CAST(SUM(CAST(CASE WHEN channel = 'Card' THEN total_litres END AS DECIMAL(38, 6))) AS DOUBLE), 0) AS card_litres,
  coalesce(CAST(SUM(CAST(CASE WHEN channel = 'Cash' THEN total_litres END AS DECIMAL(38, 6))) AS DOUBLE), 0) AS cash_litres,
  coalesce(CAST(SUM(CAST(CASE WHEN channel = 'Swipe' THEN total_litres END AS DECIMAL(38, 6))) AS DOUBLE), 0) AS swipe_litres,
  coalesce(CAST(SUM(CAST(total_litres AS DECIMAL(38, 6))) AS DOUBLE), 0) AS total_litres,
  coalesce(CAST(SUM(CAST(total_amount AS DECIMAL(38, 2))) AS DOUBLE), 0) AS total_revenue
FROM combined_channels
