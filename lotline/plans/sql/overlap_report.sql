SELECT (SELECT count(*) FROM assessment) AS assessment_parcels,
       (SELECT count(*) FROM staged) AS supplemental_rows,
       (SELECT count(*) FROM staged s WHERE EXISTS (SELECT 1 FROM assessment a WHERE a.parid = s.parid)) AS matched,
       (SELECT count(*) FROM staged s WHERE NOT EXISTS (SELECT 1 FROM assessment a WHERE a.parid = s.parid)) AS missing,
       (SELECT count(*) FROM staged s WHERE contains(s.parid, '-U')
            AND NOT EXISTS (SELECT 1 FROM assessment a WHERE a.parid = s.parid)) AS missing_units,
       (SELECT count(*) FROM staged s WHERE NOT contains(s.parid, '-U')
            AND NOT EXISTS (SELECT 1 FROM assessment a WHERE a.parid = s.parid)) AS missing_other,
       (SELECT count(*) FROM assessment a WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.parid = a.parid)) AS new_parcels
