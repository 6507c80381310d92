"""tessera: load, validate, query and maintain a constrained relational data set on Spark.

The library is organised by layer:

* ``tessera.functions``  column expressions (strict dates, typed money text, length limits)
* ``tessera.operators``  generic DataFrame operators (dense ids, key lookup, rules, changes,
  entitlement intervals, committed table store)
* ``tessera.sources``    landing-table readers
* ``tessera.plans``      the gallery jobs built from those operators
* ``tessera.streaming``  Structured Streaming versions of the ingest and audit jobs
"""

__version__ = "0.1.0"
