"""sieve: de-duplication and analytics of message data on Apache Spark.

The package is organised by the kind of work:

* ``functions``  column expressions (message parsing, fingerprints, times, tokens)
* ``sources``    readers and writers of tables and delimited or JSON files
* ``operators``  DataFrame-to-DataFrame jobs (dedup, label store, posts, text)
* ``plans``      multi-output batch jobs that compose operators and write tables
* ``streaming``  Structured Streaming jobs over files landing in a folder
"""

__version__ = "0.1.0"
