"""Column expressions shared by the operators. Every function returns a ``pyspark.sql.Column``."""
