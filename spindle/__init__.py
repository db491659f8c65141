"""spindle: classical machine learning and data mining as Spark DataFrame jobs.

Feature preparation, statistics and similarity, PCA and SVD, classification,
regression, clustering, frequent-itemset mining, recommendation and model
evaluation, expressed with Spark SQL, ``pyspark.ml`` and Structured Streaming so
that the work is partitioned and shuffled by Spark rather than run on one machine.
"""

__version__ = "0.1.0"
