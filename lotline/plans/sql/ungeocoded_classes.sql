SELECT CAST(row_number() OVER (ORDER BY row_count DESC, bldg_class) AS INTEGER) AS rank, bldg_class, row_count
FROM (SELECT coalesce(bldg_class, '(none)') AS bldg_class, count(*) AS row_count FROM properties
      WHERE latitude IS NULL GROUP BY 1)
QUALIFY rank <= 10
