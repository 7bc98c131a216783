SELECT CAST(boro AS INTEGER) AS boro, CAST(block AS INTEGER) AS block, latitude, longitude, billing_bbl, points
FROM block_centroids
