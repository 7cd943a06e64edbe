"""shoplens: Spark-native analytics for an online shop's event logs.

The library turns seven raw logs (product behaviour, web access, app
marketing, ad clicks, logins, orders and payment receipts) into
leaderboards, traffic counts, fraud filters, security alerts and payment
reconciliation, for batch tables and for Structured Streaming.

Layout:

* ``sources``   - fixed schemas, readers, ingest with quarantine, text and topic I/O
* ``functions`` - column expressions: event time, windows, log-line parsing
* ``operators`` - DataFrame -> DataFrame building blocks (sliding counts, top-N,
  sequence scans, quotas, order verdicts, interval joins, reconciliation, sketches)
* ``plans``     - named jobs that read the logs and return result DataFrames
* ``streaming`` - Structured Streaming jobs with checkpointed restart
"""

__version__ = "0.1.0"
