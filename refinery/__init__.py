"""Refine landed tables and enrich result streams with Spark DataFrames.

The package turns raw athlete tables (and any table of the same shape) into
bronze, silver and gold layers, and enriches a topic of result messages with
the athlete dimension, batch or streaming. Every function takes the caller's
SparkSession or DataFrames; connection settings always come from the caller.
"""
