"""Delivery-order normalization, daily marts and data checks as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (scans, storage,
JDBC), ``operators`` (normalization, marts, checks, merges), ``plans`` (batch
jobs and the incremental refresh) and ``streaming`` (file-stream ingest and
stream-maintained marts). ``entrypoints`` runs each job or report over a data
folder.
"""

__version__ = "0.1.0"
