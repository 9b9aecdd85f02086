"""lexiflow: word counts and TF-IDF scores for large text collections, as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (tables, files,
saved outputs, sinks), ``operators`` (lazy DataFrame operators), ``plans``
(jobs over a folder of tables and the file pipelines) and ``streaming``
(Structured Streaming jobs).  ``python -m lexiflow`` runs the file jobs.
"""
