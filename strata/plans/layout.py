"""Bringing a lake of the first load's layout into the current one.

The first load kept the feeds' texts and repeated rows: a dimension has a row for each different
combination or entry, every name column is called ``name``, and lengths and flags are text. The
current layout has one row per key, typed columns and a name column of its own in each table.

The old tables are turned back into rows of the feeds, with NULL in the columns that they lack, and
go through the same builders as a delivery. These put a name before none, so a key is without a name
only if none of its rows has one.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas as S
from strata.plans import silver
from strata.sources.lake import Lake, Part

#: Per table: the feed its rows came from, the feed's names of renamed columns, the builder, and the new name column.
FIRST_LAYOUT = {
    "song_info": (S.ENTRY_FEED, {"name": "track_name", "duration": "duration_ms"}, silver.build_song_info, "song_name"),
    "album_info": (S.ENTRY_FEED, {"name": "album_name"}, silver.build_album_info, "album_name"),
    "artist_info": (S.ENTRY_FEED, {"name": "artist_name"}, silver.build_artist_info, "artist_name"),
    "playlist_info": (S.PLAYLIST_FEED, {"playlist_id": "pid"}, silver.build_playlist_info, "playlist_name"),
    "playlist_tracks": (S.ENTRY_FEED, {"playlist_id": "pid", "position": "pos", "duration": "duration_ms"},
                        silver.build_playlist_tracks, None),
}


def is_current(table: str, rows: DataFrame) -> bool:
    """Whether a stored table has the current columns and types."""
    return {f.name: f.dataType for f in rows.schema} == {f.name: f.dataType for f in S.SILVER_SCHEMAS[table]}


def upgraded(table: str, rows: DataFrame) -> DataFrame:
    """A table of the first layout in the current one."""
    schema, names, build, _ = FIRST_LAYOUT[table]
    given = {names.get(c, c): F.col(c) for c in rows.columns}
    return build(rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]))


def upgrade_lake(lake: Lake) -> DataFrame:
    """Publish every silver table that still has the first layout anew, and report each table's rows before
    and after, and how many have no name. Tables in the current layout are left as they are, so an upgrade
    that was stopped goes on where it was."""
    before = {t: lake.latest("silver", t) for t in FIRST_LAYOUT}
    stored = {t: lake.read("silver", t, n) for t, n in before.items()}
    changed = {t: Part(upgraded(t, rows), S.BUCKET_KEYS[t]) for t, rows in stored.items() if not is_current(t, rows)}
    after = before | lake.publish_many("silver", changed)
    counts = []
    for table, (_, _, _, name) in FIRST_LAYOUT.items():
        unnamed = F.lit(None).cast("long") if name is None else F.count_if(F.col(name).isNull())
        counts += [stored[table].agg(F.count(F.lit(1)).alias("rows_before")).withColumn("table_name", F.lit(table)),
                   lake.read("silver", table, after[table])
                       .agg(F.count(F.lit(1)).alias("rows_after"), unnamed.alias("unnamed_rows"))
                       .withColumn("table_name", F.lit(table))]
    both = functools.reduce(functools.partial(DataFrame.unionByName, allowMissingColumns=True), counts)
    return both.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("rows_before", "rows_after", "unnamed_rows")])
