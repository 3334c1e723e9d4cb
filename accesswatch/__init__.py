"""Monitoring and analysis of web access logs on Apache Spark, over stored tables and live streams."""

__version__ = "0.1.0"
