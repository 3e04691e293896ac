"""folio: corpus statistics, snapshot profiling and neighbour recommendation on Spark.

Every operator is a plain function from DataFrame to DataFrame (or Column to Column),
so jobs compose with ``DataFrame.transform`` and run as one lazy Catalyst plan.
Jobs in ``folio.plans`` take ``(spark, data_dir)`` and read Parquet tables by name.
"""

__version__ = "0.1.0"
