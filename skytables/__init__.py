"""Index, cross-match, partition and map astronomical source catalogs with Apache Spark."""

__version__ = "0.1.0"
