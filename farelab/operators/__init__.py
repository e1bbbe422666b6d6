"""DataFrame -> DataFrame operators.

Operators take and return DataFrames and never collect input rows to the
Spark driver, so one transform serves batch jobs and streaming queries.
"""
