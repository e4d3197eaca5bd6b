-- Yearly totals per product with percentage change on the previous year.
SELECT a.year, a.product, a.total_litres, a.total_amount,
       CASE WHEN b.total_litres <> 0 THEN 100.0 * (a.total_litres - b.total_litres) / b.total_litres END AS litres_growth_pct,
       CASE WHEN b.total_amount <> 0 THEN 100.0 * (a.total_amount - b.total_amount) / b.total_amount END AS amount_growth_pct
FROM fuel_sales_yoy a
LEFT JOIN fuel_sales_yoy b ON a.product = b.product AND a.year = b.year + 1
