, owner_boards AS (
    SELECT 'by_roll_count' AS board,
           CAST(row_number() OVER (ORDER BY roll_count DESC, total_fmv DESC, owner_norm) AS INTEGER) AS rank, *
    FROM owners QUALIFY rank <= 50
    UNION ALL
    SELECT 'by_value', CAST(row_number() OVER (ORDER BY total_fmv DESC, roll_count DESC, owner_norm) AS INTEGER), *
    FROM owners QUALIFY row_number() OVER (ORDER BY total_fmv DESC, roll_count DESC, owner_norm) <= 50
), parcel_boards AS (
    SELECT 'top_properties' AS board, CAST(row_number() OVER (ORDER BY fmv DESC, parid) AS INTEGER) AS rank,
           parid, address, boro, zip_code, fmv, eligible, on_supplemental, owner, p.owner_norm, o.display_name AS owner_display
    FROM properties p LEFT JOIN owners o ON o.owner_norm = p.owner_norm
    WHERE fmv IS NOT NULL QUALIFY rank <= 100
    UNION ALL
    SELECT 'top_eligible', CAST(row_number() OVER (ORDER BY fmv DESC, parid) AS INTEGER),
           parid, address, boro, zip_code, fmv, eligible, on_supplemental, owner, p.owner_norm, o.display_name
    FROM properties p LEFT JOIN owners o ON o.owner_norm = p.owner_norm
    WHERE fmv IS NOT NULL AND eligible QUALIFY row_number() OVER (ORDER BY fmv DESC, parid) <= 50
)
SELECT board, rank, owner_norm, display_name, property_count, roll_count, eligible_count, total_fmv,
       CAST(NULL AS VARCHAR) AS parid, CAST(NULL AS VARCHAR) AS address, CAST(NULL AS SMALLINT) AS boro,
       CAST(NULL AS VARCHAR) AS zip_code, CAST(NULL AS BIGINT) AS fmv, CAST(NULL AS BOOLEAN) AS eligible,
       CAST(NULL AS BOOLEAN) AS on_supplemental, CAST(NULL AS VARCHAR) AS owner, CAST(NULL AS VARCHAR) AS owner_display
FROM owner_boards
UNION ALL
SELECT board, rank, owner_norm, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
       CAST(NULL AS BIGINT), parid, address, boro, zip_code, fmv, eligible, on_supplemental, owner, owner_display
FROM parcel_boards
