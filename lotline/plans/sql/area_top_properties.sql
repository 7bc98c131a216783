SELECT area_type, area, CAST(rank AS INTEGER) AS rank, parid, address, boro, zip_code, fmv, eligible, on_supplemental,
       owner, t.owner_norm, o.display_name AS owner_display
FROM (
    SELECT *, row_number() OVER (PARTITION BY area_type, area ORDER BY fmv DESC, parid) AS rank
    FROM (
        SELECT 'boro' AS area_type, CAST(boro AS VARCHAR) AS area, * FROM properties
        UNION ALL
        SELECT 'zip', zip_code, * FROM properties WHERE regexp_full_match(zip_code, '1[01][0-9]{3}')
    )
    WHERE on_supplemental AND fmv IS NOT NULL
) t LEFT JOIN owners o ON o.owner_norm = t.owner_norm
WHERE rank <= 25
