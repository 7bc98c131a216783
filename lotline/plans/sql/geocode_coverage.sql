SELECT borough, properties, with_coords,
       CASE WHEN properties > 0 THEN CAST(round(CAST(with_coords AS DECIMAL(38, 10)) * 100 / properties, 2) AS DECIMAL(5, 2)) END AS pct,
       supp,
       CASE WHEN supp > 0 THEN CAST(round(CAST(supp_coords AS DECIMAL(38, 10)) * 100 / supp, 2) AS DECIMAL(5, 2)) END AS supp_pct,
       CASE WHEN properties > 0 THEN round(CAST(with_coords AS DECIMAL(38, 10)) * 100 / properties, 2) < 97 END AS below_target
FROM (
    SELECT coalesce(CASE boro WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn' WHEN 4 THEN 'Queens'
                              WHEN 5 THEN 'Staten Island' ELSE CAST(boro AS VARCHAR) END, 'ALL') AS borough,
           count(*) AS properties, count(latitude) AS with_coords,
           count(*) FILTER (WHERE on_supplemental) AS supp,
           count(*) FILTER (WHERE on_supplemental AND latitude IS NOT NULL) AS supp_coords
    FROM properties GROUP BY ROLLUP (boro)
)
