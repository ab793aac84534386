"""A PySpark retail data warehouse that loads landing files into bronze, silver and gold tables for reporting."""

__version__ = "0.1.0"
