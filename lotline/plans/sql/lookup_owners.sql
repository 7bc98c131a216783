SELECT l.request_id, o.*
FROM owner_lookups l JOIN owners o ON o.owner_norm = trim(replace(l.owner, chr(0), ''), ' ')
