SELECT parid, latitude, longitude, geocode_pass FROM properties
