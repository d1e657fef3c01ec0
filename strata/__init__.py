"""strata: a layered playlist lake on Spark.

Raw deliveries of playlist records and playlist entries become conformed
silver tables (songs, albums, artists, playlist attributes, playlist
entries) and gold summaries. Later deliveries and manual corrections are
folded in with repeatable de-duplication, column-wise upserts and
update-only patches; every table state is published as a numbered
snapshot. Reports describe the feed's quality and the lake's contents.

Everything is expressed with DataFrame operations so that Catalyst plans
the joins, aggregations and shuffles. The package never creates or stops a
SparkSession: callers pass one in.
"""

__all__ = ["schemas"]
