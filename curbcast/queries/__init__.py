"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that run a batch or streaming job write its tables to a new scratch folder and return the written
data. To keep the tables, call `curbcast.jobs` or `curbcast.streaming` with your own output folder.
"""
