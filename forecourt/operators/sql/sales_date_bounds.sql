-- Earliest sale date over the four channels (as_of when all are empty), through as_of.
SELECT coalesce(min(sale_date), DATE '$as_of') AS start_date, DATE '$as_of' AS end_date
FROM (SELECT sale_date FROM coupon_sales UNION ALL SELECT sale_date FROM card_sales
      UNION ALL SELECT sale_date FROM cash_sales UNION ALL SELECT sale_date FROM swipe_sales)
