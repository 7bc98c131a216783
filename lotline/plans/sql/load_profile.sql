SELECT dimension, value, count(*) AS row_count, count(*) FILTER (WHERE owner_norm IS NULL) AS null_owner,
       count(*) FILTER (WHERE fmv IS NULL) AS null_fmv, count(*) FILTER (WHERE address = '') AS empty_address,
       count(*) FILTER (WHERE lot >= 1001) AS condo_lots,
       count(*) FILTER (WHERE eligible_provisional AND NOT is_coop_parent_staged) AS eligible_rows
FROM (
    SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS value, * FROM staged
    UNION ALL SELECT 'source', source_file, * FROM staged
    UNION ALL SELECT 'boro', CAST(boro AS VARCHAR), * FROM staged
)
GROUP BY dimension, value
