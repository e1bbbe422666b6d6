"""farelab: flight-fare analytics on Apache Spark.

Archived flight-search responses become typed offers; broker messages are
refined through bronze, silver and gold tables in batch or with Structured
Streaming; route metrics, fare changes and surges, schedules and a fare model
are built as DataFrame operators.

Packages:
    functions  column expressions shared by the operators (text, dates, prices)
    sources    schemas, readers and writers for the stored tables
    operators  DataFrame -> DataFrame transformations
    streaming  Structured Streaming jobs over the same operators
    plans      named end-to-end jobs that read tables from a folder
"""

__version__ = "0.1.0"
