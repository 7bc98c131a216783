, valued AS (
    SELECT trim(f[1], ' ' || chr(9)) AS parid, n AS field_no,
           CAST(nullif(regexp_replace(trim(f[n], ' ' || chr(9)), '^\+?0*', ''), '') AS BIGINT) AS fmv_then
    FROM av_split, (SELECT unnest([14, 25, 36]) AS n)
    WHERE coalesce(trim(f[5], ' ' || chr(9)), '') = ''
), flags AS (
    SELECT m.parid, v.field_no, v.fmv_then, m.fmv, m.fmv - v.fmv_then AS change, m.eligible,
           (coalesce(starts_with(m.tax_class, '1') AND (starts_with(m.bldg_class, 'A') OR starts_with(m.bldg_class, 'B') OR m.bldg_class = 'C0')
                     AND v.fmv_then > 5000000, false)
            OR coalesce(starts_with(m.bldg_class, 'R') AND v.fmv_then >= 1000000 AND m.bldg_class NOT IN ('R0', 'R9'), false))
           AND NOT s.is_coop_parent_staged
           AND NOT (coalesce(m.assessed_av > 0 AND m.exempt_av * 100 >= m.assessed_av * 95, false) AND NOT (m.lot >= 1001 AND i.boro IS NOT NULL)) AS eligible_then
    FROM merged m JOIN staged s ON s.parid = m.parid JOIN valued v ON v.parid = m.parid
    LEFT JOIN incentive i ON i.boro = m.boro AND i.block = m.block AND i.condo_number = m.condo_number
)
SELECT parid, field_no, fmv_then, fmv, change, eligible_then, eligible FROM flags WHERE eligible_then <> eligible
