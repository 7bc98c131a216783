SELECT parid, coalesce(assessed_av > 0 AND exempt_av * 100 >= assessed_av * 95, false) AS fully_exempt FROM merged
