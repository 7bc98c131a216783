SELECT gid, parid, false AS sampled FROM map_dots WHERE tier = 2
UNION ALL
SELECT gid, parid, true AS sampled FROM (
    SELECT gid, parid FROM map_dots WHERE tier IS DISTINCT FROM 2 ORDER BY md5(parid), parid, gid LIMIT 90000
)
