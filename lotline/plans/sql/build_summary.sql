, totals AS (
    SELECT 'rows' AS item, count(*) AS value FROM properties
    UNION ALL SELECT 'tier0', count(*) FILTER (WHERE NOT eligible AND NOT on_supplemental) FROM properties
    UNION ALL SELECT 'tier1', count(*) FILTER (WHERE NOT eligible AND on_supplemental) FROM properties
    UNION ALL SELECT 'tier2', count(*) FILTER (WHERE eligible) FROM properties
    UNION ALL SELECT 'with_coords', count(latitude) FROM properties
    UNION ALL SELECT 'total_fmv', CAST(coalesce(sum(fmv), 0) AS BIGINT) FROM properties
    UNION ALL SELECT 'owners', count(*) FROM owners
    UNION ALL SELECT 'multi_owners', count(*) FILTER (WHERE property_count > 1) FROM owners
    UNION ALL SELECT 'multi_on_roll', count(*) FILTER (WHERE roll_count > 1) FROM owners
)
SELECT 'totals' AS section, CAST(NULL AS INTEGER) AS rank, item, CAST(value AS BIGINT) AS value FROM totals
UNION ALL
SELECT 'top_by_property_count', CAST(row_number() OVER (ORDER BY property_count DESC, owner_norm) AS INTEGER), owner_norm,
       property_count FROM owners QUALIFY row_number() OVER (ORDER BY property_count DESC, owner_norm) <= 10
UNION ALL
SELECT 'top_by_roll_count', CAST(row_number() OVER (ORDER BY roll_count DESC, owner_norm) AS INTEGER), owner_norm,
       roll_count FROM owners QUALIFY row_number() OVER (ORDER BY roll_count DESC, owner_norm) <= 10
UNION ALL
SELECT 'top_by_eligible_count', CAST(row_number() OVER (ORDER BY eligible_count DESC, owner_norm) AS INTEGER), owner_norm,
       eligible_count FROM owners QUALIFY row_number() OVER (ORDER BY eligible_count DESC, owner_norm) <= 10
