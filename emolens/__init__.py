"""emolens: Spark jobs for a short-text emotion classifier and its monitoring.

The package turns the data work of a text-classification service into
DataFrame and Structured Streaming jobs: cleaning and profiling labelled
posts, publishing and ingesting post messages, reproducible stratified
splits, TF-IDF features, model training and evaluation, batch and streaming
scoring into a prediction log, label-drift detection with a retraining gate,
and windowed request and counter metrics for the API dashboard.

Layout:

* ``functions``  column expressions (cleaning, hashing, label names, ...)
* ``sources``    readers and writers of tables, message folders, models, runs
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
