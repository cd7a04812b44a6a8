"""rarefind: finding rare events (fraud) in large transaction tables with Spark.

The library profiles a labelled transaction table, splits and de-duplicates it
with exact stratified quotas, derives and robustly scales features, rebalances
classes, trains and tunes MLlib classifiers, evaluates them with exact
precision-recall metrics, explains them with tree Shapley values and scores
scoring requests in batch or as a stream.

Layout:

* ``sources``   -- readers and writers (tables, CSV uploads, JSON requests, model store)
* ``functions`` -- column expressions (validity checks, derived features, seeded draws)
* ``operators`` -- DataFrame-to-DataFrame operators (profiling, ranking, sampling,
  scaling, metrics, models, explanations)
* ``plans``     -- end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming`` -- Structured Streaming jobs over scoring requests
"""

__version__ = "0.1.0"
