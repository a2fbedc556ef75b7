"""Column expressions shared by the ingest, feature, audit and scoring jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it runs inside whole-stage code generation on the executors.
"""
