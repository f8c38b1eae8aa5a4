"""lumahash: perceptual image fingerprinting on Spark.

Modules:

* :mod:`lumahash.sources` - reading picture, file, manifest and stored-hash tables; writing results.
* :mod:`lumahash.functions` - column expressions on hashes, paths and validity; the SQL hash function.
* :mod:`lumahash.operators` - image transforms, hash stages, near-duplicate joins, label analysis.
* :mod:`lumahash.plans` - complete jobs over a folder of tables, one function per job.
* :mod:`lumahash.streaming` - Structured Streaming jobs over the ingest log and the change feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
