"""tidewater: a Spark-native retail warehouse pipeline.

Operational extracts are loaded into bronze tables, cleaned and deduplicated
into silver tables, tracked as type-2 history, modelled as a star schema,
checked for quality and released without sensitive columns.  Every step is a
lazy DataFrame transformation; only sources, sinks and gates run actions.
"""

__version__ = "0.1.0"
