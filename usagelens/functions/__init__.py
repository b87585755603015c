"""Column expressions: path parsing, date windows, JSON and CSV framing.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark functions, so
the work stays in the JVM and inside whole-stage code generation where Spark allows it.
"""
