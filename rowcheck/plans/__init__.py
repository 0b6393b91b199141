"""Whole jobs. Each takes a SparkSession and the folder that holds the input
tables (``<name>.parquet``) and returns a DataFrame; jobs that publish tables
write under the session's checkpoint folder and return what they wrote."""
