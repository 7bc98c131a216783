SELECT boro, block, condo_number, longitude, latitude, rows_at_point FROM modal_points
