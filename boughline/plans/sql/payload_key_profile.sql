WITH valid AS (SELECT *, count(*) OVER (PARTITION BY topic) AS total FROM decoded WHERE reason IS NULL)
SELECT topic, member.key AS key_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS records, count(*) / min(total) AS share, min(seq) AS first_seq
FROM valid, json_each(payload) AS member
GROUP BY ALL
