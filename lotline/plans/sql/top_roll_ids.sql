SELECT CAST(row_number() OVER (ORDER BY fmv DESC, parid) AS INTEGER) AS rank, parid, fmv
FROM properties WHERE on_supplemental AND fmv IS NOT NULL
QUALIFY rank <= 20000
