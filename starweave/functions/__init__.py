"""Column functions: invoice date parsing, weekday names, exact money arithmetic, schemas."""
