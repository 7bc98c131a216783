SELECT parid, bbl, boro, block, lot, tax_year, tax_class, bldg_class, owner, owner_norm, housenum_lo, housenum_hi,
       street_name, aptno, zip_code, city_name, coop_num, condo_number, fmv, address, latitude, longitude,
       source_file, assessed_av, exempt_av, false AS eligible, on_supplemental
FROM new_parcel_rows
