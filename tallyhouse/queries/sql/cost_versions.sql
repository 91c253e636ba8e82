-- The cost dimension without its placeholder.
SELECT * FROM cost_scd2_merge WHERE cost_key <> -1
