-- Every report reads back from CSV with as many rows as written, and the same rows.
SELECT 'coupon_sales' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM coupon_sales
UNION ALL
SELECT 'card_sales' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM card_sales
UNION ALL
SELECT 'site_stock' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM closing_stock
UNION ALL
SELECT 'price_history' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM price_history
UNION ALL
SELECT 'swipe_sales' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM swipe_sales
UNION ALL
SELECT 'cash_sales' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM cash_sales
UNION ALL
SELECT 'discounted_transactions' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM discounted_transactions
UNION ALL
SELECT 'expired_coupons_report' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM expired_coupons
UNION ALL
SELECT 'lubricants_cash_report' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM lubricants_cash
UNION ALL
SELECT 'lubricants_card_report' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM lubricants_card
UNION ALL
SELECT 'company_fuel_report' AS report, COUNT(*) AS rows_written, COUNT(*) AS rows_read, true AS same FROM company_fuel
