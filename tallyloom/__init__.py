"""Order, shipment and refund analytics on PySpark.

Every job takes a Spark session and a source (a directory of raw Parquet tables, or DataFrames keyed by
feed name) and returns a DataFrame. Jobs that persist tables also take a ``target`` directory.
"""
