, terms AS (
    SELECT query_id,
           nullif(upper(regexp_replace(regexp_replace(replace(q, chr(0), ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                       '[ \t\n\r\f\v]+', ' ', 'g')), '') AS t0,
           CASE WHEN mode IN ('owner', 'address') THEN mode ELSE 'all' END AS scope,
           least(greatest(coalesce(nullif(page_size, 0), 25), 1), 100) AS size,
           least(greatest(coalesce(page_offset, 0), 0), 10000) AS skip
    FROM search_terms
), hits AS (
    SELECT m.query_id, m.size, m.skip, p.*,
           CASE WHEN coalesce(p.owner_norm = m.t0, false) OR (p.address = m.t0 AND coalesce(p.housenum_lo <> '', false)) THEN 0
                WHEN starts_with(p.address, m.t0) AND coalesce(p.housenum_lo <> '', false) THEN 1
                WHEN coalesce(starts_with(p.owner_norm, m.t0), false) THEN 2
                ELSE 3 END AS quality
    FROM terms m JOIN properties p ON length(m.t0) >= 3 AND (
        (m.scope = 'owner' AND coalesce(contains(p.owner_norm, m.t0), false))
        OR (m.scope = 'address' AND contains(p.address, m.t0))
        OR (m.scope = 'all' AND (coalesce(contains(p.owner_norm, m.t0), false) OR contains(p.address, m.t0))))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY quality, on_supplemental DESC, fmv DESC NULLS LAST, parid) AS pos
    FROM hits
)
SELECT r.query_id, CAST(r.pos AS INTEGER) AS position, r.parid, r.address, r.boro, r.owner, r.owner_norm, r.fmv,
       r.eligible, r.on_supplemental, CAST(coalesce(o.property_count, 1) AS INTEGER) AS property_count
FROM ranked r LEFT JOIN owners o ON o.owner_norm = r.owner_norm
WHERE r.pos > r.skip AND r.pos <= r.skip + r.size
