SELECT * EXCLUDE (step, drop_date, effective_date)
FROM cost_steps
WHERE step = (SELECT max(step) FROM cost_steps)
