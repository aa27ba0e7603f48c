-- The daily billing figures in date order.
SELECT * FROM billing_days ORDER BY record_date
