"""Continuous ingestion and incrementally maintained totals.

* ``ingest``  appends raw CSV exports to the raw tables as files land,
  exactly once across restarts.
* ``keyed``   keeps the best raw row per key in Spark's state store and turns
  each change into a retraction of the old row and an insert of the new one.
* ``totals``  folds those changes into small running-total tables, one
  version per micro-batch.
"""
