SELECT * FROM cold_ok
