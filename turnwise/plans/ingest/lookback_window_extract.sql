-- The items dated in the 30 days before their run's local date.
SELECT item_id, run_at, session_code, date,
    (today - 30) || 'T00:00:00.000Z' AS window_start, today || 'T00:00:00.000Z' AS window_end
FROM (SELECT *, timezone('Canada/Eastern', run_at)::DATE AS today FROM items)
WHERE date >= today - 30 AND date < today
