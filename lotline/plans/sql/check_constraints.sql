, checks AS (
    SELECT 'properties' AS table_name, 'parid' AS column_name, 'duplicate' AS problem,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staged GROUP BY parid HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'properties', 'parid', 'null', (SELECT count(*) FROM staged WHERE parid IS NULL)
    UNION ALL SELECT 'properties', 'bbl', 'null', (SELECT count(*) FROM staged WHERE bbl IS NULL)
    UNION ALL SELECT 'properties', 'boro', 'null', (SELECT count(*) FROM staged WHERE boro IS NULL)
    UNION ALL SELECT 'properties', 'block', 'null', (SELECT count(*) FROM staged WHERE block IS NULL)
    UNION ALL SELECT 'properties', 'lot', 'null', (SELECT count(*) FROM staged WHERE lot IS NULL)
    UNION ALL SELECT 'properties', 'tax_year', 'null', (SELECT count(*) FROM staged WHERE tax_year IS NULL)
    UNION ALL SELECT 'properties', 'tax_class', 'null', (SELECT count(*) FROM staged WHERE tax_class IS NULL)
    UNION ALL SELECT 'properties', 'address', 'null', (SELECT count(*) FROM staged WHERE address IS NULL)
    UNION ALL SELECT 'properties', 'source_file', 'null', (SELECT count(*) FROM staged WHERE source_file IS NULL)
    UNION ALL SELECT 'properties', 'eligible', 'null', (SELECT count(*) FROM staged WHERE eligible_provisional IS NULL)
    UNION ALL SELECT 'properties', 'on_supplemental', 'null', (SELECT count(*) FROM staged WHERE on_supplemental IS NULL)
    UNION ALL SELECT 'assessment', 'parid', 'duplicate',
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM assessment GROUP BY parid HAVING count(*) > 1))
)
SELECT table_name, column_name, problem, CAST(violations AS BIGINT) AS violations FROM checks WHERE violations > 0
