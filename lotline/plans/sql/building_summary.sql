, views AS (
    SELECT l.request_id, p.parid, p.bbl, p.boro, p.block, p.condo_number
    FROM parcel_lookups l
    JOIN properties p ON p.parid = regexp_replace(replace(l.parid, chr(0), ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
), sibs AS (
    SELECT DISTINCT v.request_id, v.parid, v.bbl AS v_bbl, s.parid AS sibling_parid, s.bbl AS s_bbl
    FROM views v JOIN properties s
      ON (s.bbl = v.bbl OR (v.condo_number IS NOT NULL AND s.boro = v.boro AND s.block = v.block AND s.condo_number = v.condo_number))
    WHERE NOT coalesce(upper(trim(s.bldg_class, ' ')) = 'R0', false) OR s.parid = v.parid
), groups AS (
    SELECT request_id, parid, v_bbl, s_bbl,
           min(sibling_parid) FILTER (WHERE NOT contains(sibling_parid, '-U')) AS plain,
           count(*) FILTER (WHERE contains(sibling_parid, '-U')) AS units
    FROM sibs GROUP BY ALL
), records AS (
    SELECT request_id, plain AS building_parid, units AS record_units FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY (s_bbl = v_bbl) DESC, units DESC, plain) AS rn
        FROM groups WHERE plain IS NOT NULL AND units > 0
    ) WHERE rn = 1
), summary AS (
    SELECT c.request_id, c.parid, CAST(c.n AS INTEGER) AS sibling_count, r.building_parid,
           coalesce(r.building_parid = c.parid, false) AS is_building_record,
           CAST(coalesce(r.record_units, 0) AS INTEGER) AS record_unit_count,
           CAST(c.n - CASE WHEN r.building_parid IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS unit_count
    FROM (SELECT request_id, parid, count(*) AS n FROM sibs GROUP BY ALL) c
    LEFT JOIN records r USING (request_id)
    WHERE c.n >= 2
), units AS (
    SELECT s.request_id, s.parid AS view, CAST(row_number() OVER (PARTITION BY s.request_id ORDER BY p.fmv DESC NULLS LAST, p.parid) AS INTEGER) AS position,
           p.parid, p.address, p.boro, p.tax_class, p.bldg_class, p.aptno, p.fmv, p.eligible, p.on_supplemental,
           m.unit_count
    FROM sibs s JOIN summary m USING (request_id) JOIN properties p ON p.parid = s.sibling_parid
    WHERE m.building_parid IS NULL OR s.sibling_parid <> m.building_parid
    QUALIFY position <= 200
)
SELECT request_id, parid, sibling_count, building_parid, is_building_record, record_unit_count, unit_count FROM summary
