"""Spark-native inventory and refresh analytics over landed BI-service responses.

The library turns landed REST answers (workspace, dataset, report, schedule,
refresh, access and capacity responses) into typed tables, request tables and
reports, using DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["config", "schemas"]
