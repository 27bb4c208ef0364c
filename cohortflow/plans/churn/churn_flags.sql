SELECT * FROM flags
