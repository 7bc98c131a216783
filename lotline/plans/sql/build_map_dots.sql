SELECT * FROM map_dots
