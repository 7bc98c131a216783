SELECT count(*) AS all_count, CAST(coalesce(sum(fmv), 0) AS BIGINT) AS all_fmv,
       count(*) FILTER (WHERE on_supplemental) AS supp_count,
       CAST(coalesce(sum(fmv) FILTER (WHERE on_supplemental), 0) AS BIGINT) AS supp_fmv,
       count(*) FILTER (WHERE eligible) AS eligible_count,
       CAST(coalesce(sum(fmv) FILTER (WHERE eligible), 0) AS BIGINT) AS eligible_fmv,
       count(longitude) AS with_point
FROM properties
