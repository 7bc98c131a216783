SELECT owner,
       CASE WHEN owner_v = '' OR owner_v IN ('NAME NOT ON FILE', 'UNAVAILABLE OWNER', 'NOT ON FILE',
            'NO NAME ON FILE', 'OWNER UNKNOWN', 'UNKNOWN', 'UNKNOWN OWNER', 'N/A', 'NA', 'NONE', 'NO NAME',
            '-', '--', 'X', 'XX', 'XXX', 'OWNER', 'OWNER OF RECORD', 'TO BE DETERMINED', 'TBD')
            THEN NULL ELSE owner_v END AS owner_norm
FROM (
    SELECT owner,
           regexp_replace(regexp_replace(upper(trim(coalesce(owner, ''), ' ')), '[ \t\n\r\f\v]+', ' ', 'g'),
                          '[,. \t\n\r\f\v]+$', '') AS owner_v
    FROM (SELECT DISTINCT owner FROM raw)
)
