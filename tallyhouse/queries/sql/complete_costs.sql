-- The first row of each SKU in each cost list, if it is complete.
SELECT *
FROM normalised_costs
WHERE row_id IN (SELECT min(row_id) FROM normalised_costs GROUP BY drop_date, sku)
    AND sku IS NOT NULL AND supplier_id IS NOT NULL AND unit_cost IS NOT NULL
