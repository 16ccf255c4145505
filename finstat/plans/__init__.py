"""Runnable jobs: each function takes a SparkSession and the folder holding the input
tables, reads what it needs under declared schemas, and returns its result DataFrame.
Jobs that maintain tables also write them (and their rejects) to the session's store."""
