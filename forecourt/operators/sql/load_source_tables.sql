-- Row count and declared column count of each operational table.
SELECT 'coupon_transaction' AS table_name, COUNT(*) AS rows, 10 AS columns FROM coupon_transaction
UNION ALL
SELECT 'card_transaction' AS table_name, COUNT(*) AS rows, 19 AS columns FROM card_transaction
UNION ALL
SELECT 'cash_sale' AS table_name, COUNT(*) AS rows, 7 AS columns FROM cash_sale
UNION ALL
SELECT 'swipe_transaction' AS table_name, COUNT(*) AS rows, 6 AS columns FROM swipe_transaction
UNION ALL
SELECT 'site_stock' AS table_name, COUNT(*) AS rows, 4 AS columns FROM site_stock
UNION ALL
SELECT 'price_comparisons' AS table_name, COUNT(*) AS rows, 5 AS columns FROM price_comparisons
UNION ALL
SELECT 'company' AS table_name, COUNT(*) AS rows, 2 AS columns FROM company
UNION ALL
SELECT 'card_customer' AS table_name, COUNT(*) AS rows, 2 AS columns FROM card_customer
UNION ALL
SELECT 'coupon' AS table_name, COUNT(*) AS rows, 4 AS columns FROM coupon
UNION ALL
SELECT 'coupon_booklet' AS table_name, COUNT(*) AS rows, 3 AS columns FROM coupon_booklet
