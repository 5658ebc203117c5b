"""Column rules: each takes and returns Spark Columns, built only from Spark built-ins."""
