"""mailsieve: incremental spam/ham text classification and clustering on Spark.

Labelled mail arrives as tables, CSV files, JSON envelope streams or plain-text
lines.  mailsieve decodes it, normalises and hashes the text into fixed-width
feature vectors, trains Naive Bayes, SGD, passive-aggressive and k-means
models batch by batch, keeps every model version in a table so training can
resume, and reports predictions, metrics and learning curves as DataFrames.

Package layout:

- ``functions``: column expressions and Arrow UDFs (labels, tokens, hashing).
- ``sources``: readers and writers (tables, CSV, envelopes, wire lines, run
  logs, the model store).
- ``operators``: DataFrame -> DataFrame building blocks (batching, features,
  learners, evaluation, text normalisation).
- ``plans``: one function per named query, each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
