SELECT l.request_id, o.owner_norm, o.display_name, o.property_count, o.total_fmv, CAST(h.position AS INTEGER) AS position,
       h.parid, h.address, h.boro, h.fmv, h.eligible, h.on_supplemental,
       o.property_count > count(*) OVER (PARTITION BY l.request_id) AS truncated
FROM owner_lookups l
JOIN owners o ON o.owner_norm = trim(replace(l.owner, chr(0), ''), ' ')
JOIN (SELECT *, row_number() OVER (PARTITION BY owner_norm ORDER BY fmv DESC NULLS LAST, parid) AS position
      FROM properties) h ON h.owner_norm = o.owner_norm AND h.position <= 500
