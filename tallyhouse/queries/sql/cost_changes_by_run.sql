SELECT drop_date, change_type, count(*) AS changes FROM cost_change_log GROUP BY ALL
