-- The store master rows that break no rule.
SELECT *
FROM store_master
WHERE store_id IS NOT NULL AND (store_type IS NULL OR store_type IN ('Physical', 'Online'))
