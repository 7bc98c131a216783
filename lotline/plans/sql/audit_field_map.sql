, names AS (
    SELECT unnest(['parid', 'boro', 'block', 'lot', 'taxyr', 'tax_class', 'fmv', 'bldg_class', 'owner', 'housenum_lo', 'housenum_hi',
                   'street_name', 'zip_code', 'aptno', 'condo_number']) AS column_name,
           unnest([1, 2, 3, 4, 8, 45, 47, 72, 73, 75, 76, 77, 78, 101, 110]) AS loaded
), grid AS (SELECT column_name, CAST(field_no AS INTEGER) AS field_no, field_no = loaded AS is_loaded FROM names, range(1, 141) t(field_no)),
wide AS (
    SELECT r.*, f FROM raw r JOIN av_split ON trim(r.parid, ' ' || chr(9)) = trim(f[1], ' ' || chr(9))
    WHERE r.rectype = '1' AND coalesce(trim(f[5], ' ' || chr(9)), '') = ''
), long AS (
    SELECT n.column_name, g.field_no,
           coalesce(trim(CASE n.column_name WHEN 'parid' THEN parid WHEN 'boro' THEN boro WHEN 'block' THEN block WHEN 'lot' THEN lot
               WHEN 'taxyr' THEN taxyr WHEN 'tax_class' THEN tax_class WHEN 'fmv' THEN fmv WHEN 'bldg_class' THEN bldg_class WHEN 'owner' THEN owner
               WHEN 'housenum_lo' THEN housenum_lo WHEN 'housenum_hi' THEN housenum_hi WHEN 'street_name' THEN street_name
               WHEN 'zip_code' THEN zip_code WHEN 'aptno' THEN aptno ELSE condo_number END, ' ' || chr(9)), '') AS own,
           coalesce(trim(f[g.field_no], ' ' || chr(9)), '') AS other
    FROM wide, names n, range(1, 141) g(field_no)
), judged AS (
    SELECT column_name, field_no, own <> '' OR other <> '' AS filled,
           own = other OR (regexp_full_match(own, '\+?[0-9]+') AND regexp_full_match(other, '\+?[0-9]+') AND TRY_CAST(own AS HUGEINT) = TRY_CAST(other AS HUGEINT)) AS same
    FROM long
), counted AS (SELECT column_name, field_no, count(*) FILTER (WHERE filled) AS compared, count(*) FILTER (WHERE filled AND same) AS equal FROM judged GROUP BY ALL)
SELECT column_name, field_no, coalesce(compared, 0) AS compared, coalesce(equal, 0) AS equal,
       CASE WHEN compared > 0 THEN equal / compared END AS share, is_loaded
FROM grid LEFT JOIN counted USING (column_name, field_no)
