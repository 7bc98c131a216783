SELECT area_type, area, count(*) AS all_count, count(*) FILTER (WHERE on_supplemental) AS roll_count,
       count(*) FILTER (WHERE eligible) AS eligible_count,
       CAST(coalesce(sum(fmv) FILTER (WHERE on_supplemental), 0) AS BIGINT) AS roll_fmv,
       CAST(floor(quantile_cont(fmv, 0.5) FILTER (WHERE on_supplemental) + 0.5) AS BIGINT) AS roll_median
FROM (
    SELECT 'boro' AS area_type, CAST(boro AS VARCHAR) AS area, * FROM properties
    UNION ALL
    SELECT 'zip', zip_code, * FROM properties WHERE regexp_full_match(zip_code, '1[01][0-9]{3}')
)
GROUP BY area_type, area
