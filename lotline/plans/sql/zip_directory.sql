SELECT zip_code, CAST(sum(all_count) AS BIGINT) AS all_count, CAST(sum(roll_count) AS BIGINT) AS roll_count,
       CAST(sum(eligible_count) AS BIGINT) AS eligible_count, CAST(sum(roll_fmv) AS BIGINT) AS roll_fmv,
       list(boro ORDER BY all_count DESC, boro) AS boros,
       (list(boro ORDER BY all_count DESC, boro))[1] AS home_boro
FROM (
    SELECT boro, zip_code, count(*) AS all_count, count(*) FILTER (WHERE on_supplemental) AS roll_count,
           count(*) FILTER (WHERE eligible) AS eligible_count,
           coalesce(sum(fmv) FILTER (WHERE on_supplemental), 0) AS roll_fmv
    FROM properties WHERE regexp_full_match(zip_code, '1[01][0-9]{3}') GROUP BY boro, zip_code
)
GROUP BY zip_code
