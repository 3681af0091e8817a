"""metricloom: business metrics and document search on Apache Spark.

Declare tables, relationships, facts, dimensions and metrics once and ask
for metrics by dimensions; keep a document table validated, upserted and
searchable. Every operator is a function from DataFrames to DataFrames, so
Catalyst plans the joins, aggregations and scans.
"""

__version__ = "0.1.0"
