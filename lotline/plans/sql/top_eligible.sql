SELECT CAST(row_number() OVER (ORDER BY fmv DESC, parid) AS INTEGER) AS rank, parid, address, boro, zip_code, fmv,
       eligible, on_supplemental, owner, p.owner_norm, o.display_name AS owner_display
FROM properties p LEFT JOIN owners o ON o.owner_norm = p.owner_norm
WHERE fmv IS NOT NULL AND eligible
QUALIFY rank <= 50
