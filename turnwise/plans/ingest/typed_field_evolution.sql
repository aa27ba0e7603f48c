-- The dated items of the paged list that no later run's range covers.
SELECT date, item.sessionCode AS session_code, item.durationInSeconds AS duration_in_seconds,
    item.satisfaction AS satisfaction, item.authenticated AS authenticated,
    item.waitSeconds AS wait_seconds, item.sentiment AS sentiment, item.device AS device,
    item.ticketNumbers AS ticket_numbers
FROM paged_items i ANTI JOIN (
    SELECT run_at, min(date) AS lowest, max(date) AS highest FROM paged_items GROUP BY run_at
) r ON r.run_at > i.run_at AND i.date BETWEEN r.lowest AND r.highest
WHERE date IS NOT NULL
