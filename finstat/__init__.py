"""finstat: Spark jobs that turn fetched company pages, landed statement documents,
price files and a crawl item stream into clean, keyed financial tables.

Every job is a DataFrame-to-DataFrame function; the ``plans`` package composes them
into end-to-end loads, ``streaming`` keeps tables current from arriving data, and
``sources`` holds the declared-schema readers and the versioned table store.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
