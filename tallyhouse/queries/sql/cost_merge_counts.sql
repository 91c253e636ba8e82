SELECT d.drop_date, d.effective_date, d.merged,
    count(*) FILTER (change_type = 'new') AS inserted_new,
    count(*) FILTER (change_type = 'type2') AS closed,
    count(*) FILTER (change_type = 'type2') AS opened,
    count(*) FILTER (change_type = 'type1') AS updated_t1,
    count(*) FILTER (change_type = 'discontinued') AS discontinued,
    count(*) FILTER (change_type = 'unchanged') AS unchanged,
    count(*) FILTER (change_type <> 'unchanged') AS audit_logged
FROM cost_drops d
LEFT JOIN cost_steps s ON s.drop_date = d.drop_date
GROUP BY ALL
