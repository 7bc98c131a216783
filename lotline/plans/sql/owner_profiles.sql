SELECT owner_norm,
       CASE WHEN property_count > 0 THEN CAST(floor(CAST(total_fmv AS DECIMAL(38, 6)) / property_count + 0.5) AS BIGINT) END AS mean_fmv,
       property_count > 1 AS multi_property
FROM owners
