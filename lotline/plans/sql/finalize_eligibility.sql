SELECT parid, eligible FROM merged
