"""termrank: chi-square term selection over labelled text corpora, built on Spark DataFrames.

Every step is a lazy ``DataFrame -> DataFrame`` function made of Spark's built-in
expressions, so the same code runs on a laptop in local mode and on a cluster.
"""

__version__ = "0.1.0"
