SELECT boro, block, condo_number, units, exempt_units FROM incentive
