SELECT * FROM offsets
