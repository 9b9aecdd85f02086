"""Jobs over the catalogue tables: each takes (spark, tables_dir) and returns a DataFrame."""
