-- Overdue active coupons per company: count, distinct booklets, oldest activation.
SELECT company_name, COUNT(*) AS coupons, COUNT(DISTINCT booklet_number) AS booklets,
       MIN(activation_date) AS oldest_activation
FROM expired_coupons
GROUP BY 1
