SELECT p.parid,
       coalesce(CASE WHEN p.owner_norm IS NOT NULL THEN coalesce(o.display_name, p.owner) END, p.owner,
                'No owner on file') AS owner_label,
       CASE WHEN o.owner_norm IS NOT NULL THEN
           'Owner of ' || format('{:,}', o.property_count)
           || CASE WHEN o.property_count = 1 THEN ' parcel' ELSE ' parcels' END
           || coalesce(CASE WHEN o.roll_count <> o.property_count THEN ' (on the roll: ' || format('{:,}', o.roll_count) || ')' END, '')
       END AS holdings_label
FROM properties p LEFT JOIN owners o ON o.owner_norm = p.owner_norm
