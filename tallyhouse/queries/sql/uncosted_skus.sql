-- The SKUs that a drop sells and does not list a cost for.
SELECT drop_date, sku FROM normalised_transactions WHERE sku IS NOT NULL
EXCEPT
SELECT drop_date, sku FROM normalised_costs
