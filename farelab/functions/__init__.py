"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so the expressions stay inside whole-stage code generation.
"""
