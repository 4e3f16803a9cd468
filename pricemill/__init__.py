"""pricemill: Spark jobs over daily stock price bars and word-count text corpora.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can push filters into the scan, prune columns and plan
partial aggregation.  Readers live in ``pricemill.sources``, column expressions
in ``pricemill.functions``, table operators in ``pricemill.operators``, writers in
``pricemill.sinks``, end-to-end jobs in ``pricemill.plans`` and incremental
(Structured Streaming) versions in ``pricemill.streaming``.
"""

__version__ = "0.1.0"
