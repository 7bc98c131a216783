-- The roll build in plain SQL (DuckDB dialect), used as an independent
-- statement of what the Spark build computes. These are common table
-- expressions; a report query appends its final SELECT.
raw AS (
    SELECT *, 'TC1' AS source_file FROM roll_tc1
    UNION ALL
    SELECT *, 'TC2' AS source_file FROM roll_tc2
),
keyed AS (
    SELECT
        CASE WHEN rectype = '1' THEN parid
             ELSE parid || '-U' || lpad(CAST(row_number() OVER (
                 PARTITION BY parid, rectype
                 ORDER BY (aptno IS NULL OR aptno = ''), aptno,
                          (fmv IS NULL OR fmv = ''), fmv,
                          (coop_bldg_num IS NULL OR coop_bldg_num = ''), coop_bldg_num,
                          (coop_bldg_suffix IS NULL OR coop_bldg_suffix = ''), coop_bldg_suffix,
                          (boro IS NULL OR boro = ''), boro, (block IS NULL OR block = ''), block,
                          (lot IS NULL OR lot = ''), lot, (taxyr IS NULL OR taxyr = ''), taxyr,
                          (tax_class IS NULL OR tax_class = ''), tax_class,
                          (bldg_class IS NULL OR bldg_class = ''), bldg_class,
                          (owner IS NULL OR owner = ''), owner,
                          (housenum_lo IS NULL OR housenum_lo = ''), housenum_lo,
                          (housenum_hi IS NULL OR housenum_hi = ''), housenum_hi,
                          (street_name IS NULL OR street_name = ''), street_name,
                          (zip_code IS NULL OR zip_code = ''), zip_code,
                          (cityname IS NULL OR cityname = ''), cityname,
                          (coop_num IS NULL OR coop_num = ''), coop_num,
                          (condo_number IS NULL OR condo_number = ''), condo_number,
                          source_file) AS VARCHAR), 4, '0')
        END AS key_parid,
        count(*) FILTER (WHERE rectype <> '1') OVER (PARTITION BY parid) > 0 AS has_units,
        *
    FROM raw
),
staged_text AS (
    SELECT
        key_parid AS parid,
        CAST(trim(parid, ' ') AS BIGINT) AS bbl,
        CAST(trim(boro, ' ') AS SMALLINT) AS boro,
        CAST(trim(block, ' ') AS INTEGER) AS block,
        CAST(trim(lot, ' ') AS INTEGER) AS lot,
        CAST(trim(taxyr, ' ') AS SMALLINT) AS tax_year,
        trim(coalesce(tax_class, ''), ' ') AS tax_class,
        nullif(trim(bldg_class, ' '), '') AS bldg_class,
        nullif(trim(owner, ' '), '') AS owner,
        regexp_replace(regexp_replace(upper(trim(coalesce(owner, ''), ' ')), '[ \t\n\r\f\v]+', ' ', 'g'),
                       '[,. \t\n\r\f\v]+$', '') AS owner_v,
        nullif(trim(housenum_lo, ' '), '') AS housenum_lo,
        nullif(trim(housenum_hi, ' '), '') AS housenum_hi,
        nullif(trim(street_name, ' '), '') AS street_name,
        nullif(trim(aptno, ' '), '') AS aptno,
        nullif(trim(zip_code, ' '), '') AS zip_code,
        nullif(trim(cityname, ' '), '') AS city_name,
        nullif(trim(coop_num, ' '), '') AS coop_num,
        nullif(trim(condo_number, ' '), '') AS condo_number,
        CAST(nullif(trim(fmv, ' '), '') AS BIGINT) AS fmv,
        source_file,
        has_units
    FROM keyed
),
staged AS (
    SELECT
        parid, bbl, boro, block, lot, tax_year, tax_class, bldg_class, owner,
        CASE WHEN owner_v = '' OR owner_v IN ('NAME NOT ON FILE', 'UNAVAILABLE OWNER', 'NOT ON FILE',
             'NO NAME ON FILE', 'OWNER UNKNOWN', 'UNKNOWN', 'UNKNOWN OWNER', 'N/A', 'NA', 'NONE', 'NO NAME',
             '-', '--', 'X', 'XX', 'XXX', 'OWNER', 'OWNER OF RECORD', 'TO BE DETERMINED', 'TBD')
             THEN NULL ELSE owner_v END AS owner_norm,
        housenum_lo, housenum_hi, street_name, aptno, zip_code, city_name, coop_num, condo_number, fmv,
        trim(regexp_replace(upper(
            concat_ws(' ', housenum_lo, street_name)
            || CASE WHEN aptno IS NOT NULL AND upper(aptno) NOT IN ('RES', 'RESI') THEN ', APT ' || aptno ELSE '' END
        ), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS address,
        CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude,
        source_file,
        CAST(NULL AS BIGINT) AS assessed_av, CAST(NULL AS BIGINT) AS exempt_av,
        (coalesce(starts_with(tax_class, '1')
                  AND (starts_with(bldg_class, 'A') OR starts_with(bldg_class, 'B') OR bldg_class = 'C0')
                  AND fmv > 5000000, false)
         OR coalesce(starts_with(bldg_class, 'R') AND fmv >= 1000000
                     AND (bldg_class NOT IN ('R0', 'R9') OR contains(parid, '-U')), false)
         OR coalesce(contains(parid, '-U') AND fmv >= 1000000, false)) AS eligible_provisional,
        (NOT contains(parid, '-U') AND has_units) AS is_coop_parent_staged,
        true AS on_supplemental
    FROM staged_text
),
av_split AS (
    SELECT string_split(line, chr(9)) AS f FROM avroll_lines
),
av_fields AS (
    SELECT
        trim(f[1], ' ' || chr(9)) AS parid, trim(f[2], ' ' || chr(9)) AS boro, trim(f[3], ' ' || chr(9)) AS block,
        trim(f[4], ' ' || chr(9)) AS lot, trim(f[5], ' ' || chr(9)) AS easement, trim(f[8], ' ' || chr(9)) AS taxyr,
        trim(f[45], ' ' || chr(9)) AS tax_class, trim(f[47], ' ' || chr(9)) AS fmv,
        trim(f[49], ' ' || chr(9)) AS assessed_av, trim(f[50], ' ' || chr(9)) AS exempt_av,
        trim(f[72], ' ' || chr(9)) AS bldg_class, trim(f[73], ' ' || chr(9)) AS owner,
        trim(f[75], ' ' || chr(9)) AS housenum_lo, trim(f[76], ' ' || chr(9)) AS housenum_hi,
        trim(f[77], ' ' || chr(9)) AS street_name, trim(f[78], ' ' || chr(9)) AS zip_code,
        trim(f[101], ' ' || chr(9)) AS aptno, trim(f[110], ' ' || chr(9)) AS condo_number
    FROM av_split
),
assessment AS (
    SELECT
        parid,
        CAST(parid AS BIGINT) AS bbl,
        CAST(boro AS SMALLINT) AS boro, CAST(block AS INTEGER) AS block, CAST(lot AS INTEGER) AS lot,
        CAST(taxyr AS SMALLINT) AS tax_year,
        coalesce(tax_class, '') AS tax_class,
        nullif(bldg_class, '') AS bldg_class, nullif(owner, '') AS owner,
        nullif(housenum_lo, '') AS housenum_lo, nullif(housenum_hi, '') AS housenum_hi,
        nullif(street_name, '') AS street_name, nullif(zip_code, '') AS zip_code,
        nullif(aptno, '') AS aptno, nullif(condo_number, '') AS condo_number,
        CAST(nullif(regexp_replace(coalesce(fmv, ''), '^\+?0*', ''), '') AS BIGINT) AS fmv,
        CAST(nullif(assessed_av, '') AS BIGINT) AS assessed_av,
        CAST(nullif(exempt_av, '') AS BIGINT) AS exempt_av
    FROM av_fields
    WHERE coalesce(easement, '') = ''
),
new_rows AS (
    SELECT
        parid, bbl, boro, block, lot, tax_year, tax_class, bldg_class, owner,
        regexp_replace(regexp_replace(upper(trim(coalesce(owner, ''), ' ')), '[ \t\n\r\f\v]+', ' ', 'g'),
                       '[,. \t\n\r\f\v]+$', '') AS owner_v,
        housenum_lo, housenum_hi, street_name, aptno, zip_code, condo_number, fmv, assessed_av, exempt_av
    FROM assessment a
    WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.parid = a.parid)
),
new_parcel_rows AS (
    SELECT
        parid, bbl, boro, block, lot, tax_year, tax_class, bldg_class, owner,
        CASE WHEN owner_v = '' OR owner_v IN ('NAME NOT ON FILE', 'UNAVAILABLE OWNER', 'NOT ON FILE',
             'NO NAME ON FILE', 'OWNER UNKNOWN', 'UNKNOWN', 'UNKNOWN OWNER', 'N/A', 'NA', 'NONE', 'NO NAME',
             '-', '--', 'X', 'XX', 'XXX', 'OWNER', 'OWNER OF RECORD', 'TO BE DETERMINED', 'TBD')
             THEN NULL ELSE owner_v END AS owner_norm,
        housenum_lo, housenum_hi, street_name, aptno, zip_code,
        CAST(NULL AS VARCHAR) AS city_name, CAST(NULL AS VARCHAR) AS coop_num, condo_number, fmv,
        trim(regexp_replace(upper(
            concat_ws(' ', nullif(trim(housenum_lo, ' '), ''), nullif(trim(street_name, ' '), ''))
            || CASE WHEN nullif(trim(aptno, ' '), '') IS NOT NULL AND upper(trim(aptno, ' ')) NOT IN ('RES', 'RESI')
                    THEN ', APT ' || trim(aptno, ' ') ELSE '' END
        ), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS address,
        CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude,
        'AVROLL' AS source_file, assessed_av, exempt_av,
        false AS eligible_provisional, false AS is_coop_parent_staged, false AS on_supplemental
    FROM new_rows
),
merged_provisional AS (
    SELECT
        s.parid, s.bbl, s.boro, s.block, s.lot, s.tax_year, s.tax_class, s.bldg_class, s.owner, s.owner_norm,
        s.housenum_lo, s.housenum_hi, s.street_name, s.aptno, s.zip_code, s.city_name, s.coop_num,
        s.condo_number, s.fmv, s.address, s.latitude, s.longitude, s.source_file,
        a.assessed_av, a.exempt_av,
        s.eligible_provisional AND NOT s.is_coop_parent_staged AS eligible_demoted,
        s.on_supplemental
    FROM staged s LEFT JOIN assessment a ON a.parid = s.parid
    UNION ALL
    SELECT
        parid, bbl, boro, block, lot, tax_year, tax_class, bldg_class, owner, owner_norm,
        housenum_lo, housenum_hi, street_name, aptno, zip_code, city_name, coop_num,
        condo_number, fmv, address, latitude, longitude, source_file,
        assessed_av, exempt_av, false AS eligible_demoted, on_supplemental
    FROM new_parcel_rows
),
incentive AS (
    SELECT boro, block, condo_number, count(*) AS units,
           count(*) FILTER (WHERE assessed_av > 0 AND exempt_av * 100 >= assessed_av * 95) AS exempt_units
    FROM merged_provisional
    WHERE on_supplemental AND lot >= 1001 AND condo_number IS NOT NULL
    GROUP BY boro, block, condo_number
    HAVING count(*) > 1
       AND count(*) FILTER (WHERE assessed_av > 0 AND exempt_av * 100 >= assessed_av * 95) * 10 >= count(*) * 9
),
merged AS (
    SELECT
        m.parid, m.bbl, m.boro, m.block, m.lot, m.tax_year, m.tax_class, m.bldg_class, m.owner, m.owner_norm,
        m.housenum_lo, m.housenum_hi, m.street_name, m.aptno, m.zip_code, m.city_name, m.coop_num,
        m.condo_number, m.fmv, m.address, m.latitude, m.longitude, m.source_file, m.assessed_av, m.exempt_av,
        m.eligible_demoted AND NOT (
            coalesce(m.assessed_av > 0 AND m.exempt_av * 100 >= m.assessed_av * 95, false)
            AND NOT (m.lot >= 1001 AND i.boro IS NOT NULL)
        ) AS eligible,
        m.on_supplemental
    FROM merged_provisional m
    LEFT JOIN incentive i ON i.boro = m.boro AND i.block = m.block AND i.condo_number = m.condo_number
),
coord_parsed AS (
    SELECT
        CAST(trunc(TRY_CAST(nullif(trim(bbl, ' '), '') AS DECIMAL(38, 18))) AS BIGINT) AS bbl,
        TRY_CAST(nullif(trim(latitude, ' '), '') AS DOUBLE) AS latitude,
        TRY_CAST(nullif(trim(longitude, ' '), '') AS DOUBLE) AS longitude
    FROM coord_pages
),
coords AS (
    SELECT bbl, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY bbl ORDER BY latitude, longitude) AS rn
        FROM coord_parsed
        WHERE bbl IS NOT NULL AND latitude BETWEEN 40.0 AND 41.2 AND longitude BETWEEN -74.6 AND -73.5
    ) WHERE rn = 1
),
coord_parts AS (
    SELECT bbl, latitude, longitude, bbl // 1000000000 AS boro, (bbl // 10000) % 100000 AS block, bbl % 10000 AS lot
    FROM coords
),
block_centroids AS (
    SELECT boro, block,
           CAST(sum(CAST(round(latitude * 1e10) AS BIGINT)) AS DOUBLE) / CAST(count(latitude) AS DOUBLE) / 1e10 AS latitude,
           CAST(sum(CAST(round(longitude * 1e10) AS BIGINT)) AS DOUBLE) / CAST(count(longitude) AS DOUBLE) / 1e10 AS longitude,
           min(bbl) FILTER (WHERE lot BETWEEN 7501 AND 7599) AS billing_bbl, count(*) AS points
    FROM coord_parts GROUP BY boro, block
),
dev_points AS (
    SELECT boro, block, condo_number, latitude, longitude FROM (
        SELECT m.boro, m.block, m.condo_number, c.latitude, c.longitude,
               row_number() OVER (PARTITION BY m.boro, m.block, m.condo_number ORDER BY m.bbl) AS rn
        FROM merged m JOIN coords c ON c.bbl = m.bbl
        WHERE m.lot BETWEEN 7501 AND 7599 AND m.condo_number IS NOT NULL
    ) WHERE rn = 1
),
geocoded AS (
    SELECT
        m.* EXCLUDE (latitude, longitude),
        CASE WHEN c.bbl IS NOT NULL THEN c.latitude
             WHEN d.latitude IS NOT NULL THEN d.latitude
             WHEN m.lot >= 1001 AND bb.bbl IS NOT NULL THEN bb.latitude
             ELSE b.latitude END AS latitude,
        CASE WHEN c.bbl IS NOT NULL THEN c.longitude
             WHEN d.latitude IS NOT NULL THEN d.longitude
             WHEN m.lot >= 1001 AND bb.bbl IS NOT NULL THEN bb.longitude
             ELSE b.longitude END AS longitude,
        CAST(CASE WHEN c.bbl IS NOT NULL THEN 1
             WHEN d.latitude IS NOT NULL THEN 2
             WHEN m.lot >= 1001 AND bb.bbl IS NOT NULL THEN 3
             WHEN b.boro IS NOT NULL AND m.lot >= 1001 THEN 4
             WHEN b.boro IS NOT NULL THEN 5 END AS INTEGER) AS geocode_pass
    FROM merged m
    LEFT JOIN coords c ON c.bbl = m.bbl
    LEFT JOIN dev_points d ON m.condo_number IS NOT NULL AND d.boro = m.boro AND d.block = m.block
                          AND d.condo_number = m.condo_number
    LEFT JOIN block_centroids b ON b.boro = m.boro AND b.block = m.block
    LEFT JOIN coords bb ON bb.bbl = b.billing_bbl
),
properties AS (
    SELECT parid, bbl, boro, block, lot, tax_year, tax_class, bldg_class, owner, owner_norm,
           housenum_lo, housenum_hi, street_name, aptno, zip_code, city_name, coop_num, condo_number, fmv,
           address, latitude, longitude, source_file, assessed_av, exempt_av, eligible, on_supplemental,
           geocode_pass
    FROM geocoded
),
owner_spellings AS (
    SELECT owner_norm, owner, count(*) AS n FROM properties WHERE owner_norm IS NOT NULL GROUP BY ALL
),
owner_display AS (
    SELECT owner_norm, owner AS display_name FROM (
        SELECT *, row_number() OVER (PARTITION BY owner_norm ORDER BY n DESC, owner) AS rn
        FROM owner_spellings WHERE owner IS NOT NULL
    ) WHERE rn = 1
),
owners AS (
    SELECT p.owner_norm, coalesce(d.display_name, p.owner_norm) AS display_name,
           CAST(count(*) AS INTEGER) AS property_count,
           CAST(count(*) FILTER (WHERE on_supplemental) AS INTEGER) AS roll_count,
           CAST(count(*) FILTER (WHERE eligible) AS INTEGER) AS eligible_count,
           CAST(coalesce(sum(fmv), 0) AS BIGINT) AS total_fmv
    FROM properties p LEFT JOIN owner_display d USING (owner_norm)
    WHERE p.owner_norm IS NOT NULL
    GROUP BY p.owner_norm, d.display_name
),
unit_groups AS (
    SELECT bbl, split_part(parid, '-U', 1) AS base, bool_or(eligible) AS any_flagged
    FROM properties WHERE contains(parid, '-U') GROUP BY ALL
),
marked AS (
    SELECT p.*, (u.base IS NOT NULL) AS is_coop_parent, coalesce(u.any_flagged, false) AS is_parent_of_flagged
    FROM properties p
    LEFT JOIN unit_groups u ON NOT contains(p.parid, '-U') AND u.bbl = p.bbl AND u.base = p.parid
),
keyed_dots AS (
    SELECT *,
        CASE WHEN condo_number IS NOT NULL AND (lot >= 1001 OR starts_with(upper(trim(coalesce(bldg_class, ''), ' ')), 'R'))
                 THEN 'C:' || boro || ':' || block || ':' || condo_number
             WHEN contains(parid, '-U') OR is_coop_parent THEN 'B:' || bbl
             ELSE 'P:' || parid END AS gid
    FROM marked
),
modal_points AS (
    SELECT boro, block, condo_number, longitude, latitude, n AS rows_at_point FROM (
        SELECT boro, block, condo_number, longitude, latitude, count(*) AS n,
               row_number() OVER (PARTITION BY boro, block, condo_number
                                  ORDER BY count(*) DESC, longitude, latitude) AS rn
        FROM properties WHERE condo_number IS NOT NULL AND latitude IS NOT NULL
        GROUP BY boro, block, condo_number, longitude, latitude
    ) WHERE rn = 1
),
snapped AS (
    SELECT k.* EXCLUDE (longitude, latitude),
           coalesce(mp.longitude, k.longitude) AS longitude, coalesce(mp.latitude, k.latitude) AS latitude
    FROM keyed_dots k
    LEFT JOIN modal_points mp ON k.condo_number IS NOT NULL AND mp.boro = k.boro AND mp.block = k.block
                             AND mp.condo_number = k.condo_number
    WHERE k.latitude IS NOT NULL
),
dot_reps AS (
    SELECT gid, parid, longitude, latitude FROM (
        SELECT gid, parid, longitude, latitude,
               row_number() OVER (PARTITION BY gid ORDER BY is_parent_of_flagged DESC, eligible DESC,
                                  is_coop_parent DESC, fmv DESC NULLS LAST, parid) AS rn
        FROM snapped
    ) WHERE rn = 1
),
map_dots AS (
    SELECT s.gid, r.parid, r.longitude, r.latitude,
           CAST(CASE WHEN bool_or(s.eligible) THEN 2 WHEN bool_or(s.on_supplemental) THEN 1 ELSE 0 END AS INTEGER) AS tier,
           CAST(coalesce(sum(s.fmv) FILTER (WHERE NOT contains(s.parid, '-U')), sum(s.fmv)) AS BIGINT) AS fmv,
           CAST(greatest(count(*) FILTER (WHERE NOT s.is_coop_parent
                         AND coalesce(upper(trim(s.bldg_class, ' ')) <> 'R0', true)), 1) AS INTEGER) AS member_count,
           CAST(count(*) FILTER (WHERE s.eligible) AS INTEGER) AS eligible_count
    FROM snapped s JOIN dot_reps r USING (gid)
    GROUP BY s.gid, r.parid, r.longitude, r.latitude
)
