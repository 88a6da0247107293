"""A marketplace data warehouse on Spark: from landed CSV files to business reports."""

__version__ = "0.1.0"
