SELECT CAST(p.pass AS INTEGER) AS geocode_pass,
       (SELECT count(*) FROM properties WHERE geocode_pass = p.pass) AS matched,
       (SELECT count(*) FROM properties WHERE geocode_pass <= p.pass) AS cumulative,
       (SELECT count(*) FROM properties) AS total_rows
FROM range(1, 6) p(pass)
