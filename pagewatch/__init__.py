"""pagewatch: page-creation event analytics on Spark.

Decodes page-creation events from a message log or captured feed text, keeps
the users and pages tables current (in batch or with Structured Streaming),
computes the trailing-window reports and answers the question endpoints' calls,
all as DataFrame plans built from Spark's own expressions.
"""

__version__ = "0.1.0"
