-- Row count of each of the eleven reports, keyed by its file stem.
SELECT 'coupon_sales' AS report, COUNT(*) AS rows FROM coupon_sales
UNION ALL
SELECT 'card_sales' AS report, COUNT(*) AS rows FROM card_sales
UNION ALL
SELECT 'site_stock' AS report, COUNT(*) AS rows FROM closing_stock
UNION ALL
SELECT 'price_history' AS report, COUNT(*) AS rows FROM price_history
UNION ALL
SELECT 'swipe_sales' AS report, COUNT(*) AS rows FROM swipe_sales
UNION ALL
SELECT 'cash_sales' AS report, COUNT(*) AS rows FROM cash_sales
UNION ALL
SELECT 'discounted_transactions' AS report, COUNT(*) AS rows FROM discounted_transactions
UNION ALL
SELECT 'expired_coupons_report' AS report, COUNT(*) AS rows FROM expired_coupons
UNION ALL
SELECT 'lubricants_cash_report' AS report, COUNT(*) AS rows FROM lubricants_cash
UNION ALL
SELECT 'lubricants_card_report' AS report, COUNT(*) AS rows FROM lubricants_card
UNION ALL
SELECT 'company_fuel_report' AS report, COUNT(*) AS rows FROM company_fuel
