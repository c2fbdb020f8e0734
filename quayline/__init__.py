"""quayline: layered, incremental rental-marketplace analytics on Apache Spark.

Raw CSV rows for hosts, listings and bookings are landed with audit columns,
typed and deduplicated into staging, enriched into silver, tracked as SCD
Type 2 history and joined into reporting marts, with data-quality checks at
every layer. Every step is a DataFrame (or Structured Streaming) operator.

Subpackages:

- ``functions``: column-level parsers and derivations.
- ``operators``: reusable relational, incremental, history and quality operators.
- ``sources``: feed readers, CSV landing parsers, batch loaders and sinks.
- ``streaming``: file-stream ingest, typed bronze streams and change-data folds.
- ``plans``: the rental models and the jobs built from them.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
