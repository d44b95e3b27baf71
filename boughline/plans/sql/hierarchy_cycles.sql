WITH RECURSIVE walks AS (
    SELECT node_id, parent_id AS next_id, [node_id] AS met FROM stored_nodes
    UNION ALL
    SELECT w.node_id, n.parent_id, met || [next_id]
    FROM walks w JOIN stored_nodes n ON n.node_id = next_id AND NOT list_contains(met, next_id)
)
SELECT node_id, list_min(met[entry:]) AS cycle_id, len(met[entry:])::INT AS cycle_length, entry - 1 AS distance
FROM (SELECT *, list_position(met, next_id) AS entry FROM walks WHERE list_contains(met, next_id))
