SELECT key_parid AS parid, source_file, parid AS raw_parid, boro, block, lot, taxyr, rectype, tax_class, bldg_class,
       owner, housenum_lo, housenum_hi, street_name, aptno, zip_code, cityname, coop_bldg_num, coop_bldg_suffix,
       coop_num, condo_number, fmv
FROM keyed
