SELECT parid,
       CASE WHEN trim(coalesce(address, '')) <> '' THEN trim(coalesce(address, ''))
            ELSE 'BBL ' || CAST(bbl // 1000000000 AS VARCHAR) || '-' || lpad(CAST((bbl // 10000) % 100000 AS VARCHAR), 5, '0')
                 || '-' || lpad(CAST(bbl % 10000 AS VARCHAR), 4, '0') END AS address_label,
       CASE WHEN housenum_lo IS NOT NULL AND housenum_hi IS NOT NULL AND housenum_lo <> housenum_hi
                THEN housenum_lo || '–' || housenum_hi
            ELSE coalesce(housenum_lo, housenum_hi) END AS house_range
FROM properties
