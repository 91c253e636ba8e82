SELECT * FROM (
    SELECT row_id,
        unnest([
            if(movement_type NOT IN
                ('receipt', 'sale_out', 'transfer_in', 'transfer_out', 'adjustment'),
                'unknown_type', NULL),
            if(quantity = 0, 'zero_quantity', NULL),
            if(quantity < 0 AND movement_type IN ('receipt', 'transfer_in')
                OR quantity > 0 AND movement_type IN ('sale_out', 'transfer_out'),
                'wrong_sign', NULL)]) AS rule_name,
        movement_id, movement_type, quantity
    FROM clean_movements)
WHERE rule_name IS NOT NULL
