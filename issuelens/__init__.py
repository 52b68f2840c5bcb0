"""Issue-activity analytics on Spark.

Reads GitHub-style event archives and topics, flattens issue events into a
replay-safe table, and answers questions about every repository in one job.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.

    from issuelens import build_session, queries, streams
    spark = build_session()
    queries.top_closer_per_repo(spark, "/data/issues").show()
"""

from issuelens.plans import queries, streams
from issuelens.session import build_session

__all__ = ["build_session", "queries", "streams"]
__version__ = "0.1.0"
