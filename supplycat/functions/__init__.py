"""Column expressions used by the catalogs and exports; all built-in Spark functions."""
