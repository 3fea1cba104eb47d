WITH inputs AS (
    SELECT id AS row_id, * FROM {{accident_inputs}}
)
SELECT row_id AS id, * EXCLUDE (row_id) FROM {{tree_leaves}}
