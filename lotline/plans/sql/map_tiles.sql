, placed AS (
    SELECT z.zoom, d.*, (longitude + 180) / 360 * (1::BIGINT << z.zoom) AS fx,
           (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * (1::BIGINT << z.zoom) AS fy
    FROM map_dots d, (SELECT CAST(unnest(range(8, 20)) AS INTEGER) AS zoom) z
)
SELECT zoom, CAST(floor(fx) AS INTEGER) AS x, CAST(floor(fy) AS INTEGER) AS y, count(*) AS dots,
       count(*) FILTER (WHERE tier = 1) AS roll_dots, count(*) FILTER (WHERE tier = 2) AS eligible_dots,
       CAST(sum(member_count) AS BIGINT) AS members, CAST(sum(eligible_count) AS BIGINT) AS eligible_members, CAST(sum(fmv) AS BIGINT) AS fmv,
       first(parid ORDER BY tier DESC, coalesce(fmv, -1) DESC, parid) AS top_parid
FROM placed GROUP BY ALL
