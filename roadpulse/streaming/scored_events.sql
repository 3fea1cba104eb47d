WITH inputs AS (
    SELECT message_id AS row_id, * FROM {{live_events}}
)
SELECT * EXCLUDE (row_id) FROM inputs JOIN {{tree_leaves}} USING (row_id)
