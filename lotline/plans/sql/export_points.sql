SELECT parid, floor(longitude * 100000 + 0.5) / 100000 AS lng, floor(latitude * 100000 + 0.5) / 100000 AS lat, fmv,
       coalesce(tier, 1) AS tier, coalesce(member_count, 1) AS members, coalesce(eligible_count, 0) AS eligible_members
FROM map_dots
