SELECT p.parid, coalesce(o.display_name, p.owner) AS owner_display, coalesce(o.property_count, 1) AS property_count
FROM properties p LEFT JOIN owners o ON o.owner_norm = p.owner_norm
