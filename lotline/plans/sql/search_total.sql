, terms AS (
    SELECT query_id,
           nullif(upper(regexp_replace(regexp_replace(replace(q, chr(0), ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                       '[ \t\n\r\f\v]+', ' ', 'g')), '') AS t0,
           CASE WHEN mode IN ('owner', 'address') THEN mode ELSE 'all' END AS scope
    FROM search_terms
), matched AS (
    SELECT m.query_id, count(p.parid) AS n
    FROM terms m LEFT JOIN properties p ON length(m.t0) >= 3 AND (
        (m.scope = 'owner' AND coalesce(contains(p.owner_norm, m.t0), false))
        OR (m.scope = 'address' AND contains(p.address, m.t0))
        OR (m.scope = 'all' AND (coalesce(contains(p.owner_norm, m.t0), false) OR contains(p.address, m.t0))))
    GROUP BY m.query_id
)
SELECT query_id, CAST(least(n, 10000) AS INTEGER) AS total, n > 10000 AS total_capped FROM matched
