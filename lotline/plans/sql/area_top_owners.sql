SELECT t.area_type, t.area, CAST(t.rank AS INTEGER) AS rank, t.owner_norm,
       coalesce(o.display_name, t.owner_norm) AS display_name, t.roll_count, t.eligible_count, t.roll_fmv
FROM (
    SELECT area_type, area, owner_norm, count(*) AS roll_count, count(*) FILTER (WHERE eligible) AS eligible_count,
           CAST(coalesce(sum(fmv), 0) AS BIGINT) AS roll_fmv,
           row_number() OVER (PARTITION BY area_type, area ORDER BY count(*) DESC, coalesce(sum(fmv), 0) DESC, owner_norm) AS rank
    FROM (
        SELECT 'boro' AS area_type, CAST(boro AS VARCHAR) AS area, * FROM properties
        UNION ALL
        SELECT 'zip', zip_code, * FROM properties WHERE regexp_full_match(zip_code, '1[01][0-9]{3}')
    )
    WHERE on_supplemental AND owner_norm IS NOT NULL
    GROUP BY area_type, area, owner_norm
) t LEFT JOIN owners o USING (owner_norm)
WHERE t.rank <= 10
