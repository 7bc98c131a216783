SELECT parid, address FROM staged
