"""Taking things back out of a versioned lake: old states, single playlists, a whole delivery.

Each job works on the step log and the bucketed snapshots of ``builds.build_versioned``, and can be run
again after a stop at any point:

* ``expire_states`` gives up the states before a delivery. Buckets that a kept state shares stay.
* ``erase_from_lake`` removes playlists from every state, old ones included, by writing the buckets that
  hold them anew. The ids are recorded, so that later replays of a delivery don't bring them back.
* ``withdraw`` replays the log without a delivery, from the newest state before it, and records that as a
  step of its own. A build that goes on later starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import builds, gold, maintain
from strata.plans import sqltext as Q
from strata.plans.builds import SILVER_TABLES, Step
from strata.sources import feeds
from strata.sources.lake import Lake, new_work_path

PLAYLIST_TABLES = ["playlist_info", "playlist_tracks"]


def delivery_steps(lake: Lake) -> dict[int, int]:
    """The step that merged each delivery."""
    return {m["batch"]: n for n, m in builds.completed_steps(lake).items() if m["kind"] == "delivery"}


def first_kept_step(lake: Lake) -> int:
    """Steps before it have expired."""
    return max((m["before"] for m in builds.manifests(lake, "expiry").values()), default=1)


# --- expiry --------------------------------------------------------------------------

def expire_states(lake: Lake, batch: int) -> int:
    """Give up all silver states older than the one right after delivery ``batch``, and return how many folders were
    removed. The newest state always stays."""
    steps, before = builds.completed_steps(lake), delivery_steps(lake)[batch]
    if before > first_kept_step(lake):
        builds.write_manifest(lake, "expiry", len(builds.manifests(lake, "expiry")) + 1, {"before": before})
    kept = [m["tables"] for n, m in steps.items() if n >= first_kept_step(lake)]
    return sum(lake.expire("silver", t, {tables[t] for tables in kept}) for t in SILVER_TABLES)


def stored_states(lake: Lake) -> DataFrame:
    """(table_name, batch, status, row_count) of the silver tables right after each delivery."""
    steps, first, rows = builds.completed_steps(lake), first_kept_step(lake), []
    for batch, n in sorted(delivery_steps(lake).items()):
        for t in SILVER_TABLES:
            kept = n >= first
            rows.append((t, batch, "kept" if kept else "expired",
                         lake.read("silver", t, steps[n]["tables"][t]).count() if kept else None))
    return lake.spark.createDataFrame(rows, "table_name string, batch int, status string, row_count long")


# --- erasure -------------------------------------------------------------------------

def erased_playlists(lake: Lake) -> DataFrame | None:
    """All playlist ids ever asked to be erased."""
    return lake.read("requests", "erased_playlists") if lake.exists("requests", "erased_playlists") else None


def erase_from_lake(lake: Lake, playlists: DataFrame) -> None:
    """Remove all rows of ``playlists``, a table of playlist_id, from every state of silver and gold."""
    asked, known = playlists.select("playlist_id").where("playlist_id IS NOT NULL").distinct(), erased_playlists(lake)
    if known is None or not asked.join(known, "playlist_id", "left_anti").isEmpty():
        lake.publish("requests", "erased_playlists", asked if known is None else asked.union(known).distinct())
    for layer in ("silver", "gold"):
        for t in PLAYLIST_TABLES:
            if lake.exists(layer, t):
                lake.erase(layer, t, "playlist_id", asked)


def _state_sizes(lake: Lake) -> dict[tuple[str, int], int]:
    steps = builds.completed_steps(lake)
    return {(t, batch): lake.read("silver", t, steps[n]["tables"][t]).count()
            for batch, n in delivery_steps(lake).items() if n >= first_kept_step(lake) for t in PLAYLIST_TABLES}


# --- withdrawal -----------------------------------------------------------------------

def withdraw(lake: Lake, batch: int, playlist_feed: DataFrame, entry_feed: DataFrame, fixes: DataFrame) -> bool:
    """Make the newest state what the same steps give without delivery ``batch``. Returns whether anything changed: a
    delivery that the lake never took, or no longer holds, changes nothing."""
    done = builds.completed_steps(lake)
    last = max(done)
    gone = {m["batch"] for m in done.values() if m["kind"] == "withdraw"}
    if batch in gone or batch not in delivery_steps(lake):
        builds.bring_gold_up_to_date(lake, done[last]["tables"])
        return False
    gone.add(batch)
    first = min(n for b, n in delivery_steps(lake).items() if b in gone)
    base = max((n for n in done if first_kept_step(lake) <= n < first), default=0)
    snapshots = done[base]["tables"] if base else {}
    for n, m in sorted(done.items()):
        if n > base and m["kind"] != "withdraw" and not (m["kind"] == "delivery" and m["batch"] in gone):
            step = Step(m["kind"], m["batch"], m["playlist_id"], m["playlist_name"])
            snapshots = builds.run_step(lake, snapshots, step, playlist_feed, entry_feed, fixes)
    if not snapshots:  # it was the only one
        snapshots = lake.publish_many("silver", builds.whole({t: lake.read("silver", t).limit(0) for t in SILVER_TABLES}))
    erased = erased_playlists(lake)
    if erased is not None:
        for t in PLAYLIST_TABLES:
            lake.erase("silver", t, "playlist_id", erased)
    # A table that the replay left as it was before the delivery becomes the newest one again.
    snapshots = {t: lake.restore("silver", t, n) for t, n in snapshots.items()}
    builds.record_step(lake, last + 1, Step("withdraw", batch), snapshots, done[last]["through"])
    builds.bring_gold_up_to_date(lake, snapshots)
    return True


# --- queries ---------------------------------------------------------------------------

def _built_lake(spark: SparkSession, base_dir: str, root: str | None) -> Lake:
    lake = Lake(spark, root or new_work_path(spark, "versioned"))
    builds.build_versioned(lake, feeds.playlist_feed(spark, base_dir), feeds.entry_feed(spark, base_dir),
                           feeds.playlist_fixes(spark, base_dir), builds.default_steps(feeds.delivery_numbers(spark, base_dir)))
    return lake


def expire_snapshots(spark: SparkSession, base_dir: str, k: int = 2, root: str | None = None) -> DataFrame:
    """Build the versioned lake, give up the states before delivery ``k``, and list what is left of each state."""
    lake = _built_lake(spark, base_dir, root)
    expire_states(lake, k)
    return stored_states(lake)


def erase_playlists(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the versioned lake, erase every playlist that has a manual correction, and count the rows that went from
    and stayed in each state."""
    lake = _built_lake(spark, base_dir, root)
    before = _state_sizes(lake)
    erase_from_lake(lake, feeds.playlist_fixes(spark, base_dir))
    rows = [(t, batch, before[t, batch] - left, left) for (t, batch), left in sorted(_state_sizes(lake).items())]
    return spark.createDataFrame(rows, "table_name string, batch int, rows_erased long, rows_left long")


def withdraw_delivery(spark: SparkSession, base_dir: str, d: int = 2, root: str | None = None) -> DataFrame:
    """Build the versioned lake, withdraw delivery ``d``, and return the new gold summary."""
    lake = _built_lake(spark, base_dir, root)
    withdraw(lake, d, feeds.playlist_feed(spark, base_dir), feeds.entry_feed(spark, base_dir), feeds.playlist_fixes(spark, base_dir))
    return lake.read("gold", "playlist_info")


# --- reference SQL -----------------------------------------------------------------------

def _state_counts_sql(keys: str, feed: str, where: str = "true") -> str:
    """The number of different keys delivered up to each delivery."""
    return (f"SELECT b.batch, (SELECT COUNT(*) FROM (SELECT DISTINCT {keys} FROM {feed} f WHERE f.batch <= b.batch AND {where})) AS n "
            "FROM deliveries b")


EXPIRE_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, batch, CASE WHEN batch < 2 THEN 'expired' ELSE 'kept' END AS status, "
    f"CASE WHEN batch >= 2 THEN n END AS row_count FROM ({_state_counts_sql(keys, feed, where)})"
    for table, keys, feed, where in (
        ("song_info", "track_uri", "entry_feed", "track_uri IS NOT NULL"),
        ("album_info", "album_uri", "entry_feed", "album_uri IS NOT NULL"),
        ("artist_info", "artist_uri", "entry_feed", "artist_uri IS NOT NULL"),
        ("playlist_info", "pid", "playlist_feed", "true"), ("playlist_tracks", "pid, pos", "entry_feed", "true")))

ERASE_PLAYLISTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, a.batch, a.n AS rows_erased, b.n - a.n AS rows_left "
    f"FROM ({_state_counts_sql(keys, feed, 'pid IN (SELECT playlist_id FROM playlist_fixes)')}) a "
    f"JOIN ({_state_counts_sql(keys, feed)}) b USING (batch)"
    for table, keys, feed in (("playlist_info", "pid", "playlist_feed"), ("playlist_tracks", "pid, pos", "entry_feed")))

WITHDRAW_DELIVERY_SQL = f"""
WITH playlist_feed AS (SELECT * FROM main.playlist_feed WHERE batch <> 2),
entry_feed AS (SELECT * FROM main.entry_feed WHERE batch <> 2)
SELECT * FROM ({gold.summary_sql(maintain.state_with_fixes_sql(3, 3), Q.folded_entries('true'), True)})
"""
