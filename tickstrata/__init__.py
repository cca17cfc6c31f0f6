"""Market tick ingestion and analytics on Apache Spark.

The pipeline follows a medallion architecture: bronze stores every parseable tick, silver stores validated,
deduplicated ticks, and gold stores per-minute aggregates. A *topic* is one instrument's feed.
"""

__version__ = "0.1.0"
