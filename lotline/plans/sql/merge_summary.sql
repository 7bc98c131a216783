, sections AS (
    SELECT 'tier' AS section, CAST(CASE WHEN eligible THEN 2 WHEN on_supplemental THEN 1 ELSE 0 END AS VARCHAR) AS item,
           on_supplemental, fmv FROM merged
    UNION ALL SELECT 'added', 'AVROLL', on_supplemental, fmv FROM merged WHERE NOT on_supplemental
    UNION ALL SELECT 'source', source_file, on_supplemental, fmv FROM merged
    UNION ALL SELECT 'boro', CAST(boro AS VARCHAR), on_supplemental, fmv FROM merged
)
SELECT section, item, CAST(NULL AS INTEGER) AS rank, count(*) AS row_count,
       count(*) FILTER (WHERE on_supplemental) AS supplemental_rows, CAST(coalesce(sum(fmv), 0) AS BIGINT) AS fmv
FROM sections WHERE item IS NOT NULL GROUP BY section, item
UNION ALL
SELECT 'top_eligible', parid, CAST(row_number() OVER (ORDER BY fmv DESC NULLS LAST, parid) AS INTEGER), 1, 1, fmv
FROM merged WHERE eligible
QUALIFY row_number() OVER (ORDER BY fmv DESC NULLS LAST, parid) <= 10
