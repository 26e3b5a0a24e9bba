"""driftload: load versioned database dumps into Spark tables.

One application runs in many regional instances at different schema versions and
exports each instance's tables as ZIP dumps. driftload catalogues the dumps,
reconciles the declared schemas across versions, parses the delimited data files
in parallel and loads every file all-or-nothing into Parquet version tables that
hang under shared parent tables, so any Spark query can read all versions at once.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
