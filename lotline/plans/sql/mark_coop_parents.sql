SELECT parid, is_coop_parent, is_parent_of_flagged FROM marked
