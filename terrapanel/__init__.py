"""Turn public country-level sources into a validated country-month feature table with Spark."""

__version__ = "0.1.0"
