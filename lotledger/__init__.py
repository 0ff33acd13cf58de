"""lotledger: lot-based warehouse inventory and dispatch jobs on Spark.

Stock is never stored: it is always received bundles minus shipped bundles.
The package reads the two ledgers (``lots`` and ``shipments``) and the raw
request tables, and expresses every report, check and ledger change as a
DataFrame job.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
