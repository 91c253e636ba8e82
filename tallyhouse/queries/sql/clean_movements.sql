SELECT *
FROM normalised_movements
WHERE row_id IN (SELECT min(row_id) FROM inv_movements GROUP BY drop_date, movement_id)
    AND COLUMNS(* EXCLUDE (reference_id, notes)) IS NOT NULL
