SELECT parid, is_coop_parent_staged AS is_coop_parent, eligible_provisional AND NOT is_coop_parent_staged AS eligible
FROM staged
