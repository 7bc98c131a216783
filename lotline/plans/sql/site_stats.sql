, top_holders AS (
    SELECT owner_norm, display_name, property_count, total_fmv,
           row_number() OVER (ORDER BY property_count DESC, total_fmv DESC, owner_norm) AS rank
    FROM owners QUALIFY rank <= 20
)
SELECT count(*) AS all_count, CAST(coalesce(sum(fmv), 0) AS BIGINT) AS all_fmv,
       count(*) FILTER (WHERE on_supplemental) AS supp_count,
       CAST(coalesce(sum(fmv) FILTER (WHERE on_supplemental), 0) AS BIGINT) AS supp_fmv,
       count(*) FILTER (WHERE eligible) AS eligible_count,
       CAST(coalesce(sum(fmv) FILTER (WHERE eligible), 0) AS BIGINT) AS eligible_fmv,
       count(longitude) AS with_point,
       (SELECT count(*) FROM owners) AS owners,
       (SELECT count(*) FROM owners WHERE property_count > 1) AS multi_owners,
       (SELECT coalesce(list({'owner_norm': owner_norm, 'display_name': display_name,
                              'property_count': property_count, 'total_fmv': total_fmv} ORDER BY rank), [])
        FROM top_holders) AS top_owners
FROM properties
