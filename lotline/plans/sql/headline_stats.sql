SELECT * FROM (
    SELECT count(*) AS all_count, count(*) FILTER (WHERE on_supplemental) AS roll_count,
           count(*) FILTER (WHERE eligible) AS eligible_count,
           CAST(coalesce(sum(fmv) FILTER (WHERE on_supplemental), 0) AS BIGINT) AS roll_fmv
    FROM properties
) WHERE roll_count > 0
