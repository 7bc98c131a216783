SELECT parid, zip_code FROM merged WHERE regexp_full_match(zip_code, '1[01][0-9]{3}')
