SELECT 'properties' AS table_name, count(*) AS row_count FROM properties
UNION ALL SELECT 'owners', count(*) FROM owners
UNION ALL SELECT 'map_dots', count(*) FROM map_dots
