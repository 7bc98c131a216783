SELECT b.box_id, b.status, b.west, b.south, b.east, b.north,
       CASE WHEN b.status = 'ok' THEN (SELECT count(*) FROM map_dots d
            WHERE d.longitude BETWEEN b.west AND b.east AND d.latitude BETWEEN b.south AND b.north) ELSE 0 END AS dots
FROM (
    SELECT box_id,
           CASE WHEN min_lng IS NULL OR min_lat IS NULL OR max_lng IS NULL OR max_lat IS NULL
                     OR NOT (isfinite(min_lng) AND isfinite(min_lat) AND isfinite(max_lng) AND isfinite(max_lat)) THEN 'malformed'
                WHEN min_lng > max_lng OR min_lat > max_lat THEN 'inverted'
                WHEN (max_lng - min_lng) * (max_lat - min_lat) > 1 THEN 'too_large'
                WHEN greatest(min_lng, -74.35) > least(max_lng, -73.65) OR greatest(min_lat, 40.44) > least(max_lat, 40.94) THEN 'outside'
                ELSE 'ok' END AS status,
           greatest(min_lng, -74.35) AS w0, greatest(min_lat, 40.44) AS s0, least(max_lng, -73.65) AS e0, least(max_lat, 40.94) AS n0
    FROM map_boxes
) x, LATERAL (SELECT x.box_id, x.status,
                     CASE WHEN x.status IN ('ok', 'outside') THEN x.w0 END AS west,
                     CASE WHEN x.status IN ('ok', 'outside') THEN x.s0 END AS south,
                     CASE WHEN x.status IN ('ok', 'outside') THEN x.e0 END AS east,
                     CASE WHEN x.status IN ('ok', 'outside') THEN x.n0 END AS north) b
