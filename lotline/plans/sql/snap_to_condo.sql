SELECT parid, longitude, latitude FROM snapped
