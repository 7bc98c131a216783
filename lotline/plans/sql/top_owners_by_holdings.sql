SELECT CAST(row_number() OVER (ORDER BY property_count DESC, total_fmv DESC, owner_norm) AS INTEGER) AS rank, *
FROM owners QUALIFY rank <= 20
