SELECT c.node_id, arg_min(s.tax_code, distance) AS tax_code,
    arg_min(ancestor_id, distance) FILTER (s.tax_code IS NOT NULL) AS tax_from_id, bool_and(active) AS visible
FROM closure c JOIN node_settings s ON s.node_id = c.ancestor_id
GROUP BY c.node_id
