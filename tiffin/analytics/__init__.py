"""Analytics for finance, loyalty, operations and data audits.

Each analysis takes a `StarSchema` or source DataFrames, so it can run on a persisted warehouse or on raw
extracts. Each also has a convenience wrapper that takes a SparkSession and a directory of Parquet extracts.
"""
