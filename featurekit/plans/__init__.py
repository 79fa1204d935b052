"""Jobs: each reads the raw tables below a base folder and returns a DataFrame."""
