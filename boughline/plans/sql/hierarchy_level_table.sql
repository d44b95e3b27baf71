SELECT node_id, depth,
    path[1] AS level_0, path[2] AS level_1, path[3] AS level_2, path[4] AS level_3, path[5] AS level_4,
    NOT EXISTS (SELECT 1 FROM stored_nodes child WHERE child.parent_id = f.node_id) AS is_leaf,
    (
        SELECT string_agg(coalesce(s.name, s.node_id), ' / ' ORDER BY ancestor_depth)
        FROM closure c JOIN node_settings s ON s.node_id = c.ancestor_id WHERE c.node_id = f.node_id
    ) AS breadcrumb
FROM forest f
