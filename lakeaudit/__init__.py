"""Catalog, personal-data detection and column profiling for Parquet data lakes.

Every public function takes and returns ordinary Spark DataFrames.  Metadata
is treated as data: the lake's file listing, the Parquet footers, catalogs,
sensitivity flags and column profiles are all tables, so the work is
distributed by Spark and nothing but small plan inputs ever reaches the driver.
"""

__version__ = "0.1.0"
