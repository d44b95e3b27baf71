-- Relations that the statements in this folder share. Instants are given as plain timestamps in UTC.
-- DuckDB reads the first of a repeated JSON key and the library the last, so inputs must not repeat keys.
WITH RECURSIVE
messages AS (
    SELECT * REPLACE (sent_at AT TIME ZONE 'UTC' AS sent_at), try(decode(msg_value)) AS doc
    FROM (SELECT 'nodes' AS topic, * FROM node_messages UNION ALL SELECT 'products', * FROM product_messages)
),
parsed AS (
    -- DuckDB accepts trailing commas and non-finite numbers, so those are ruled out apart from the strings.
    SELECT *,
        CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(doc, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN doc END AS payload
    FROM messages
),
decoded AS (
    SELECT *,
        CASE
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
            WHEN doc IS NULL THEN 'bad_encoding'
            WHEN payload IS NULL THEN 'not_object'
            WHEN (payload ->> 'id') IS NULL THEN 'no_id'
            WHEN topic = 'products' AND NOT json_exists(payload, 'parentIds') THEN 'no_parent_ids'
        END AS reason
    FROM parsed
),
node_records AS (
    SELECT seq, sent_at, payload ->> 'id' AS node_id, payload ->> 'parentId' AS parent_id, doc
    FROM decoded WHERE topic = 'nodes' AND reason IS NULL
),
product_records AS (
    SELECT seq AS product_seq, sent_at, payload ->> 'id' AS product_id, payload ->> '$.parentIds[*]' AS parent_ids, doc
    FROM decoded WHERE topic = 'products' AND reason IS NULL
),
links AS (
    SELECT *, unnest(parent_ids) AS parent_id, (generate_subscripts(parent_ids, 1) - 1)::INT AS pos FROM product_records
),
last_nodes AS (
    SELECT * FROM node_records QUALIFY seq = max(seq) OVER (PARTITION BY node_id)
),
last_products AS (
    SELECT * FROM product_records QUALIFY product_seq = max(product_seq) OVER (PARTITION BY product_id)
),
first_sent AS (
    SELECT node_id, parent_id, min(seq) AS seq FROM node_records GROUP BY ALL
),
routes AS (
    -- Every way down from a root, with the [seq, hops] at which it is complete.
    SELECT node_id, [seq, 0] AS moment, [node_id] AS visited FROM first_sent WHERE parent_id IS NULL
    UNION ALL
    SELECT e.node_id, greatest([e.seq, 0], [r.moment[1], r.moment[2] + 1]), r.visited || [e.node_id]
    FROM first_sent e JOIN routes r ON e.parent_id = r.node_id AND NOT list_contains(r.visited, e.node_id)
),
timed AS (
    SELECT n.*, if(n.parent_id IS NULL, [seq, 0], greatest([seq, 0], [p.moment[1], p.moment[2] + 1])) AS moment
    FROM node_records n
    LEFT JOIN (SELECT node_id, min(moment) AS moment FROM routes GROUP BY ALL) p ON n.parent_id = p.node_id
    WHERE n.parent_id IS NULL OR p.node_id IS NOT NULL
),
bound AS (
    SELECT c.*, c.moment[1] AS resolved_seq, p.seq AS parent_seq
    FROM timed c LEFT JOIN timed p ON p.node_id = c.parent_id AND p.moment < c.moment
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.moment DESC, p.seq DESC) = 1
),
versions AS (
    SELECT *, [seq] AS chain, [node_id] AS path, '[' || node_id || ' : null : null]' AS display
    FROM bound WHERE parent_id IS NULL
    UNION ALL
    SELECT c.*, p.chain || [c.seq], p.path || [c.node_id],
        '[' || c.node_id || ' : ' || c.parent_id || ' : ' || p.display || ']'
    FROM bound c JOIN versions p ON c.parent_seq = p.seq
),
awaiting AS (
    SELECT * FROM links
    LEFT JOIN (SELECT node_id AS parent_id, min(resolved_seq) AS first_seq FROM bound GROUP BY ALL) USING (parent_id)
),
changes AS (
    SELECT '+I' AS change_kind, product_seq, pos, b.seq AS node_seq, product_id, l.parent_id,
        greatest(product_seq, resolved_seq) AS at_seq
    FROM links l JOIN bound b ON l.parent_id = b.node_id
    UNION ALL
    SELECT '+I', product_seq, pos, NULL, product_id, parent_id, product_seq
    FROM awaiting WHERE first_seq IS NULL OR first_seq > product_seq
    UNION ALL
    SELECT '-D', product_seq, pos, NULL, product_id, parent_id, first_seq FROM awaiting WHERE first_seq > product_seq
),
paths AS (
    SELECT node_id, parent_id, [node_id] AS path FROM stored_nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT c.node_id, c.parent_id, p.path || [c.node_id] FROM stored_nodes c JOIN paths p ON c.parent_id = p.node_id
),
forest AS (
    SELECT *, path[1] AS root_id, (len(path) - 1)::INT AS depth, array_to_string(path, ' > ') AS lineage FROM paths
),
closure AS (
    SELECT *, depth - ancestor_depth AS distance
    FROM (
        SELECT node_id, root_id, depth, unnest(path) AS ancestor_id,
            (generate_subscripts(path, 1) - 1)::INT AS ancestor_depth
        FROM forest
    )
),
node_settings AS (
    SELECT node_id,
        if(json_type(payload, 'name') = 'VARCHAR', payload ->> 'name', NULL) AS name,
        if(json_type(payload, 'taxCode') = 'VARCHAR', payload ->> 'taxCode', NULL) AS tax_code,
        if(json_type(payload, 'website') = 'VARCHAR', payload ->> 'website', NULL) AS website,
        (payload -> 'active')::VARCHAR IS DISTINCT FROM 'false' AS active
    FROM (SELECT node_id, if(json_valid(doc), doc, '{}') AS payload FROM stored_nodes)
),
merged_nodes AS (
    SELECT node_id, parent_id, doc, sent_at AS written_at, seq AS last_seq FROM last_nodes
    UNION ALL
    SELECT node_id, parent_id, doc, written_at AT TIME ZONE 'UTC', NULL
    FROM stored_nodes ANTI JOIN last_nodes USING (node_id)
),
merged_paths AS (
    SELECT node_id, [node_id] AS path FROM merged_nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT c.node_id, p.path || [c.node_id] FROM merged_nodes c JOIN merged_paths p ON c.parent_id = p.node_id
),
entries AS (
    SELECT product_id, unnest(parent_ids) AS node_id, (generate_subscripts(parent_ids, 1) - 1)::INT AS pos
    FROM stored_products
),
listed AS (
    SELECT DISTINCT product_id, node_id FROM entries WHERE node_id IS NOT NULL
),
missing AS (
    (SELECT parent_id AS missing_id FROM stored_nodes WHERE parent_id IS NOT NULL UNION SELECT node_id FROM listed)
    EXCEPT SELECT node_id FROM stored_nodes
),
log_lines AS (
    SELECT * REPLACE (logged_at AT TIME ZONE 'UTC' AS logged_at),
        string_split(raw_line, ',') AS fields,
        CASE
            WHEN coalesce(raw_line, '') = '' THEN 'empty'
            WHEN len(fields) < 6 THEN 'few_fields'
            WHEN NOT regexp_full_match(fields[6], '[+-]?[0-9]+') THEN 'not_integer'
            WHEN try_cast(fields[6] AS INT) IS NULL THEN 'out_of_range'
        END AS reason
    FROM click_lines
),
all_clicks AS (
    SELECT line_id, logged_at, fields[1] AS user_id, fields[2] AS network_name, fields[3] AS user_ip,
        fields[4] AS user_country, fields[5] AS website, try_cast(fields[6] AS INT) AS time_spent
    FROM log_lines WHERE reason IS NULL
),
us_clicks AS (
    SELECT * FROM all_clicks WHERE user_country = 'US'
),
site_windows AS (
    SELECT time_bucket(INTERVAL 10 SECOND, logged_at) AS window_start, website, count(*) AS clicks,
        count(DISTINCT user_id) AS users, sum(time_spent)::BIGINT AS total_time
    FROM us_clicks GROUP BY ALL
)
