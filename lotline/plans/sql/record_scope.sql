, scoped AS (
    SELECT parid, is_coop_parent, contains(parid, '-U') AS unit,
           upper(trim(coalesce(bldg_class, ''), ' ')) AS cls,
           trim(coalesce(aptno, ''), ' ') <> '' AND condo_number IS NULL AS apt_whole
    FROM marked
)
SELECT parid,
       CASE WHEN NOT unit AND cls = 'R9' AND is_coop_parent THEN 'building_scale_r9_units'
            WHEN NOT unit AND cls = 'R9' THEN 'building_scale_r9'
            WHEN NOT unit AND cls = 'R0' THEN 'building_scale_r0'
            WHEN is_coop_parent THEN 'coop_building'
            WHEN unit THEN 'coop_unit'
            WHEN starts_with(cls, 'S') AND apt_whole THEN 'mixed_use_apartment'
            WHEN starts_with(cls, 'S') THEN 'mixed_use'
            WHEN apt_whole THEN 'whole_parcel_apartment' END AS record_scope,
       NOT unit AND cls IN ('R9', 'R0') AS is_building_scale,
       is_coop_parent,
       unit AS is_coop_unit,
       starts_with(cls, 'S') AS is_mixed_use
FROM scoped
