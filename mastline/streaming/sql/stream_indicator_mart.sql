SELECT * FROM indicator_mart
