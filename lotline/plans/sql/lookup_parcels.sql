SELECT l.request_id, p.* EXCLUDE (geocode_pass)
FROM parcel_lookups l
JOIN properties p ON p.parid = regexp_replace(replace(l.parid, chr(0), ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
