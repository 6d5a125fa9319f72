"""A retail data warehouse on Spark that loads point-of-sale logs and product catalogs into a star schema for reporting."""

__version__ = "0.1.0"
