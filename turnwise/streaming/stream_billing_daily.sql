-- The stream ends with the same report as the nightly job.
SELECT * FROM billing_days
