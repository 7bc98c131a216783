SELECT bbl, latitude, longitude FROM coords
