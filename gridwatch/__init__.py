"""gridwatch: street-asset topology and fault-group analytics on Apache Spark.

The library turns asset and fault change feeds into current-state tables,
attaches assets to streets, keeps every asset's two nearest neighbours along
its street and across streets, and finds groups of adjacent assets that share
an open fault, reporting each group's life as events.

Layout:
    sources/    reading tables and raw change feeds, validation and rejects
    functions/  Column expressions: geodesy, parsing, addresses
    operators/  reusable DataFrame operators: spatial joins, nearest
                neighbours, change capture, graph components, group replay
    plans/      the named jobs built from the operators
    streaming/  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
