WITH newest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY moment DESC, seq DESC) = 1
), ancestors AS (
    SELECT node_id, seq, unnest(chain) AS ancestor_seq, unnest(path) AS ancestor_id,
        len(chain) - generate_subscripts(chain, 1) AS steps
    FROM newest
)
SELECT node_id, seq, count(*)::INT AS stale_ancestors, arg_min(ancestor_id, steps) AS nearest_stale_id,
    min(steps)::INT AS distance
FROM ancestors WHERE ancestor_seq NOT IN (SELECT seq FROM newest)
GROUP BY node_id, seq
