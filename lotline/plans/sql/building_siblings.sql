, views AS (
    SELECT l.request_id, p.parid, p.bbl, p.boro, p.block, p.condo_number
    FROM parcel_lookups l
    JOIN properties p ON p.parid = regexp_replace(replace(l.parid, chr(0), ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
), sibs AS (
    SELECT DISTINCT v.request_id, v.parid, v.bbl AS v_bbl, s.parid AS sibling_parid, s.bbl AS s_bbl
    FROM views v JOIN properties s
      ON (s.bbl = v.bbl OR (v.condo_number IS NOT NULL AND s.boro = v.boro AND s.block = v.block AND s.condo_number = v.condo_number))
    WHERE NOT coalesce(upper(trim(s.bldg_class, ' ')) = 'R0', false) OR s.parid = v.parid
)
SELECT request_id, parid, sibling_parid FROM sibs
