SELECT parid, bbl, boro, block, lot, tax_year, tax_class, bldg_class, owner, housenum_lo, housenum_hi, street_name,
       zip_code, aptno, condo_number, fmv, assessed_av, exempt_av
FROM assessment
