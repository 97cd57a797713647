"""shoppulse: live e-commerce analytics as Spark DataFrame jobs.

The package turns a shop's raw app logs and database change entries into the
figures a storefront dashboard shows: daily active devices, order revenue by
day and hour, coupon-abuse alerts over sliding windows, and a keyword search
over sale details with gender and age breakdowns.

Layout:

* ``sources``   -- reading the input tables, as batches or as streams.
* ``functions`` -- column expressions (JSON fields, log time, masks, tokens).
* ``operators`` -- DataFrame -> DataFrame building blocks shared by batch and
  streaming code.
* ``plans``     -- the named queries, each a function of (spark, data_dir).
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent
  sinks.
"""

__version__ = "0.1.0"
