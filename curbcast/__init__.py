"""Forecast cab demand and income with Spark, using historical trips, historical weather and a weather forecast."""

__version__ = "0.1.0"
