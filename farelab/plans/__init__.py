"""Named end-to-end jobs.

Each job takes a SparkSession and the folder holding the stored tables and
returns a DataFrame. Jobs that write (streams, archives, models, exports)
write under a fresh folder inside the session's shared checkpoint folder.
"""
