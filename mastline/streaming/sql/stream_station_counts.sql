SELECT * FROM state_mart
