-- When the point-of-sale feed is consumed, the report equals the batch swipe sales report.
SELECT * FROM swipe_sales
