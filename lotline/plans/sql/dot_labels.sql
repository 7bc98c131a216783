, labelled AS (
    SELECT d.gid, d.member_count, p.address, upper(trim(p.aptno, ' ')) AS apt,
           CASE WHEN trim(coalesce(p.address, '')) <> '' THEN trim(coalesce(p.address, ''))
                ELSE 'BBL ' || CAST(p.bbl // 1000000000 AS VARCHAR) || '-' || lpad(CAST((p.bbl // 10000) % 100000 AS VARCHAR), 5, '0')
                     || '-' || lpad(CAST(p.bbl % 10000 AS VARCHAR), 4, '0') END AS label
    FROM map_dots d LEFT JOIN properties p ON p.parid = d.parid
)
SELECT gid,
       CASE WHEN member_count >= 2 AND coalesce(apt, '') <> '' AND ends_with(label, ', APT ' || apt)
            THEN left(label, length(label) - length(', APT ' || apt))
            ELSE label END AS dot_label
FROM labelled
