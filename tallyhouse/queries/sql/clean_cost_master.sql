SELECT * FROM complete_costs WHERE unit_cost > 0
