SELECT count(*) AS dots, count(*) FILTER (WHERE tier = 2) AS tier2_dots,
       count(*) FILTER (WHERE member_count > 1) AS multi_member_dots, max(member_count) AS max_members
FROM map_dots
