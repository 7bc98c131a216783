SELECT gid,
       CAST(row_number() OVER (PARTITION BY longitude, latitude ORDER BY tier DESC, coalesce(fmv, -1) DESC, parid) AS INTEGER) AS stack_rank,
       CAST(count(*) OVER (PARTITION BY longitude, latitude) - 1 AS INTEGER) AS others_here
FROM map_dots
