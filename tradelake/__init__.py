"""tradelake: a Spark-native bronze/silver/gold engine for a stream of JSON stock trades.

Messages are decoded, deduplicated per micro-batch and upserted into a bronze table keyed by
``operation_id``; bronze is split into silver sales and purchases, which are counted per exchange
into gold. Reports on top cover data quality, history, trends, patterns and anomalies.

Importing the package starts no Spark session.
"""

__version__ = "0.1.0"
