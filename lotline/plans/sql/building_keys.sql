SELECT parid, gid FROM keyed_dots
