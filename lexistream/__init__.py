"""lexistream: Spark-native analytics for a Japanese reading aid.

The package turns a mixed feed of submitted sentences and word clicks into
gated sentences, word lists with readings and conjugation labels, lookup
statistics and word recommendations.  Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function, so the same code
serves batch jobs and Structured Streaming.  Importing the package starts no
Spark session.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
