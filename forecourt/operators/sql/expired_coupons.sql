-- Active-looking coupons activated strictly before as_of minus three calendar months.
SELECT p.barcode, b.booklet_number, p.activation_date, c.name AS company_name,
       p.status AS coupon_status
FROM coupon p
JOIN coupon_booklet b ON p.coupon_booklet_id = b.id
JOIN company c ON b.company_id = c.id
WHERE p.activation_date IS NOT NULL
  AND p.activation_date < CAST(DATE '$as_of' - INTERVAL 3 MONTH AS TIMESTAMP)
  AND lower(p.status) LIKE '%active%'
