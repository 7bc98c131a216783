SELECT CAST(row_number() OVER (ORDER BY total_fmv DESC, roll_count DESC, owner_norm) AS INTEGER) AS rank, *
FROM owners QUALIFY rank <= 50
