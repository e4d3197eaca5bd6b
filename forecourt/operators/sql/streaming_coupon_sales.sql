-- When the redemption feed is consumed, the report equals the batch coupon sales report.
SELECT * FROM coupon_sales
