SELECT parid, CAST(CASE WHEN eligible THEN 2 WHEN on_supplemental THEN 1 ELSE 0 END AS INTEGER) AS tier,
       CASE WHEN boro IS NULL THEN 'Unknown' WHEN boro = 1 THEN 'Manhattan' WHEN boro = 2 THEN 'The Bronx'
            WHEN boro = 3 THEN 'Brooklyn' WHEN boro = 4 THEN 'Queens' WHEN boro = 5 THEN 'Staten Island'
            ELSE 'Borough ' || boro END AS boro_name,
       CASE WHEN boro = 1 THEN 'manhattan' WHEN boro = 2 THEN 'bronx' WHEN boro = 3 THEN 'brooklyn'
            WHEN boro = 4 THEN 'queens' WHEN boro = 5 THEN 'staten-island' ELSE CAST(boro AS VARCHAR) END AS boro_slug
FROM properties
