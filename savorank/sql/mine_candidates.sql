SELECT * FROM mined
