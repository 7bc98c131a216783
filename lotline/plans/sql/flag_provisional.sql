SELECT parid, eligible_provisional AS eligible FROM staged
