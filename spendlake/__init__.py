"""A bronze, silver and gold data lake for payment transactions, built on PySpark."""

__version__ = "0.1.0"
