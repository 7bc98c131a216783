SELECT * FROM properties
