SELECT CAST(row_number() OVER (ORDER BY roll_count DESC, total_fmv DESC, owner_norm) AS INTEGER) AS rank, *
FROM owners QUALIFY rank <= 50
