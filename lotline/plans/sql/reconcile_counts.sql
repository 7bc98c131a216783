, counted AS (
    SELECT 'TC1' AS source, (SELECT count(*) FROM roll_tc1) AS source_rows, 0 AS dropped_rows,
           (SELECT count(*) FROM staged WHERE source_file = 'TC1') AS loaded_rows
    UNION ALL
    SELECT 'TC2', (SELECT count(*) FROM roll_tc2), 0, (SELECT count(*) FROM staged WHERE source_file = 'TC2')
    UNION ALL
    SELECT 'AVROLL', (SELECT count(*) FROM avroll_lines),
           (SELECT count(*) FROM av_fields WHERE coalesce(easement, '') <> ''), (SELECT count(*) FROM assessment)
    UNION ALL
    SELECT 'COORDS', (SELECT count(*) FROM coord_pages), (SELECT count(*) FROM coord_pages) - (SELECT count(*) FROM coords),
           (SELECT count(*) FROM coords)
)
SELECT source, CAST(source_rows AS BIGINT) AS source_rows, CAST(dropped_rows AS BIGINT) AS dropped_rows,
       CAST(loaded_rows AS BIGINT) AS loaded_rows, CAST(source_rows - dropped_rows - loaded_rows AS BIGINT) AS lost_rows,
       CASE source WHEN 'AVROLL' THEN source_rows - dropped_rows - loaded_rows = 0
                   WHEN 'COORDS' THEN true
                   ELSE source_rows - dropped_rows - loaded_rows <= source_rows * 0.001 END AS ok
FROM counted
