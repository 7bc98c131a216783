SELECT source_file, parid, hash FROM (
    SELECT source_file, parid, md5(parid) AS hash,
           row_number() OVER (PARTITION BY source_file ORDER BY md5(parid), parid) AS rn
    FROM (SELECT DISTINCT source_file, trim(parid, ' ') AS parid FROM raw)
) WHERE (source_file = 'TC1' AND rn <= 7000) OR (source_file = 'TC2' AND rn <= 3000)
