"""Jobs over a folder of fleet tables: each reads the tables it needs and runs operators.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Where a
job's result can be stated in SQL, the module carries that SQL as a
constant named for what it computes; the tests run it in DuckDB over the
same Parquet files and compare.
"""
