"""Compare and synchronise tables between two database endpoints with Spark.

The library finds tables a destination lacks and columns that drifted between
two catalogs, gates a sync on that verdict, upserts keyed rows (overwrite or
keep on conflict) into versioned Parquet or JDBC tables, exports tables as SQL
``INSERT`` scripts, and builds day and week calendars with Monday-first week
numbering.  Every step is a DataFrame plan; only table names and counts reach
the Spark driver.
"""

__version__ = "0.1.0"
