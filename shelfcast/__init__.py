"""Retail analytics and demand forecasting on Apache Spark."""

__version__ = "0.1.0"
