"""lendspark: credit-risk and lending-decision analytics as Spark jobs.

Modules:
  sources    reading the lending tables, typed ingest, model and table persistence
  functions  Column -> Column helpers: status labels, field parsing, rewards, key hashing
  operators  DataFrame -> DataFrame analyses: profiling, exact quantiles, ranking,
             evaluation metrics, splits, policy values, validation, status merging
  ml         preparation state, logistic regression, the data-parallel network and
             conservative Q-learning trainers
  plans      the named jobs, each a function of (spark, tables_dir, ...)
  streaming  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
