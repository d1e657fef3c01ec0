"""Building and updating the lake.

* ``load_initial`` turns one delivery into five silver tables, then builds
  the two gold tables from the *stored* silver (not from the raw lineage)
  and exports the summary as JSON Lines.
* ``merge_delivery`` folds a later delivery and its corrections into the
  stored silver tables and brings gold up to date. Tables are split into buckets,
  and only those that hold a touched key are written anew.
* ``build_versioned`` applies an ordered list of steps (deliveries and
  corrections), publishing every changed table as a new snapshot after each
  step and recording the step in a manifest, so a stopped build resumes from
  the newest complete step. Every step is idempotent, so replaying one is
  harmless.

Each step reads stored snapshots and writes new ones, so lineage never
grows across steps and an executor loss only recomputes the current step.
"""

from __future__ import annotations

import dataclasses
import functools
import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.operators import merge
from strata.operators.compare import compare_multisets
from strata.plans import gold, maintain, silver
from strata.plans import sqltext as Q
from strata.sources import feeds
from strata.sources.lake import Lake, Part, bucket_of, child_dirs, is_complete, new_work_path

SILVER_TABLES = ["song_info", "album_info", "artist_info", "playlist_info", "playlist_tracks"]
DIM_KEYS = {"song_info": "track_uri", "album_info": "album_uri", "artist_info": "artist_uri"}
PATCHED = ["playlist_name", "collaborative"]
LARGE = {"playlist_tracks"}  # tables with a row for each entry are written where their rows are


# --- initial load and incremental update ----------------------------------------

def whole(tables: dict[str, DataFrame]) -> dict[str, Part]:
    """Complete tables, to be stored in buckets."""
    return {t: Part(df, S.BUCKET_KEYS[t], in_place=t in LARGE) for t, df in tables.items()}


def gold_tables(lake: Lake, snapshots: dict[str, int] | None = None, wide: bool = False,
                buckets: frozenset[int] | None = None) -> dict[str, DataFrame]:
    """Gold summary and listing from the stored silver tables, on request of some buckets of playlists only."""
    s = {t: lake.read("silver", t, (snapshots or {}).get(t), buckets=buckets if t.startswith("playlist") else None)
         for t in SILVER_TABLES}
    if wide:
        return {"playlist_info": gold.build_gold_playlist_info(s["playlist_info"], s["playlist_tracks"], count_repeats=True),
                "playlist_tracks": gold.build_gold_playlist_tracks_wide(s["playlist_tracks"], s["song_info"])}
    return {"playlist_info": gold.build_gold_playlist_info(s["playlist_info"], s["playlist_tracks"]),
            "playlist_tracks": gold.build_gold_playlist_tracks(s["playlist_tracks"], s["song_info"],
                                                               s["album_info"], s["artist_info"])}


def publish_gold(lake: Lake, wide: bool = False, snapshots: dict[str, int] | None = None) -> None:
    """Both gold tables from the whole of the stored silver tables."""
    lake.publish_many("gold", whole(gold_tables(lake, snapshots, wide)))


def refresh_gold(lake: Lake, playlists: DataFrame) -> frozenset[int] | None:
    """Rebuild both gold tables in the buckets of ``playlists``, a table of playlist_id, and return these. Where gold and
    silver aren't split alike, all of gold is rebuilt. Songs, albums and artists never change
    once they are stored, so no other row of gold can have changed."""
    bases = {t: lake.latest("gold", t) for t in ("playlist_info", "playlist_tracks")}
    counts = {lake.bucket_count("gold", t, n) for t, n in bases.items()}
    counts |= {lake.bucket_count("silver", t, lake.latest("silver", t)) for t in bases}
    if len(counts) > 1 or None in counts:
        publish_gold(lake)
        return None
    touched = frozenset(r[0] for r in playlists.select(bucket_of("playlist_id", counts.pop())).distinct().collect())
    lake.publish_many("gold", {t: Part(df, "playlist_id", touched, bases[t], in_place=t in LARGE)
                               for t, df in gold_tables(lake, buckets=touched).items()})
    return touched


def export_summary_json(lake: Lake) -> None:
    """The stored gold summary as JSON Lines, a table of its own."""
    lake.publish("gold", "playlist_info_json", lake.read("gold", "playlist_info"), fmt="json")


def silver_from_delivery(playlists: DataFrame, entries: DataFrame,
                         wide: bool = False) -> dict[str, DataFrame]:
    tables = silver.build_silver(playlists, entries)
    if wide:
        tables["playlist_tracks"] = silver.build_playlist_tracks_in_place(entries, wide=True)
    return tables


def load_initial(lake: Lake, playlists: DataFrame, entries: DataFrame) -> None:
    """One delivery to five silver tables, two gold tables and a JSON export.
    Each write publishes a whole new state of its table."""
    lake.publish_many("silver", whole(silver_from_delivery(playlists, entries)))
    publish_gold(lake)
    export_summary_json(lake)


def merged_silver(current: dict[str, DataFrame], playlists: DataFrame | None,
                  entries: DataFrame | None, fixes: DataFrame | None,
                  wide: bool = False) -> dict[str, DataFrame]:
    """The silver tables after a delivery (either feed may be absent) and then
    the corrections due after it. Only changed tables are returned."""
    out: dict[str, DataFrame] = {}
    if playlists is not None:
        out["playlist_info"] = merge.upsert(current["playlist_info"],
                                            silver.build_playlist_info(playlists), ["playlist_id"])
    if fixes is not None:
        base = out.get("playlist_info", current["playlist_info"])
        out["playlist_info"] = merge.patch_rows(base, fixes, ["playlist_id"], PATCHED)
    if entries is not None:
        out["playlist_tracks"] = silver.merge_playlist_tracks(current["playlist_tracks"], entries, wide=wide)
        new_dims = {"song_info": silver.build_song_info(entries),
                    "album_info": silver.build_album_info(entries),
                    "artist_info": silver.build_artist_info(entries)}
        for t, df in new_dims.items():
            out[t] = merge.insert_missing(current[t], df, [DIM_KEYS[t]])
    return out


def changed_silver(lake: Lake, snapshots: dict[str, int], playlists: DataFrame | None, entries: DataFrame | None,
                   fixes: DataFrame | None, wide: bool = False, in_place: bool = True) -> dict[str, Callable[[], Part]]:
    """The same merges as ``merged_silver`` on stored tables, each prepared when it is published and limited to the buckets
    that hold a delivered or corrected key. Dimensions change where they lack a key only. Merging ``in_place`` moves few
    entries but reads them several times; choose otherwise for entries that are costly to work out."""
    def playlist_info() -> Part:
        def merged(current: DataFrame, within) -> DataFrame:
            if playlists is not None:
                current = merge.upsert(current, silver.build_playlist_info(playlists), ["playlist_id"])
            return current if fixes is None else merge.patch_rows(current, fixes, ["playlist_id"], PATCHED)

        keys = [df.select(F.col(c).alias("playlist_id")) for df, c in ((playlists, "pid"), (fixes, "playlist_id")) if df is not None]
        return lake.change("silver", "playlist_info", snapshots["playlist_info"], "playlist_id",
                           functools.reduce(DataFrame.unionAll, keys), merged)

    def playlist_tracks() -> Part:
        def merged(current: DataFrame, within) -> DataFrame:
            if in_place:
                return silver.merge_playlist_tracks(current, entries, wide=wide)
            return merge.upsert(current, silver.build_playlist_tracks(entries, wide=wide), ["playlist_id", "position"])

        part = lake.change("silver", "playlist_tracks", snapshots["playlist_tracks"], "playlist_id",
                           entries.select(F.col("pid").alias("playlist_id")), merged)
        return dataclasses.replace(part, in_place=in_place)

    def dimension(table: str, build: Callable[[DataFrame], DataFrame]) -> Part:
        key = DIM_KEYS[table]
        stored = lake.read("silver", table, snapshots[table]).select(key)
        new = entries.select(key).where(F.col(key).isNotNull()).distinct().join(stored, key, "left_anti")
        return lake.change("silver", table, snapshots[table], key, new,
                           lambda current, within: merge.insert_missing(current, within(build(entries)), [key]))

    out: dict[str, Callable[[], Part]] = {}
    if playlists is not None or fixes is not None:
        out["playlist_info"] = playlist_info
    if entries is not None:
        out["playlist_tracks"] = playlist_tracks
        for table, build in (("song_info", silver.build_song_info), ("album_info", silver.build_album_info),
                             ("artist_info", silver.build_artist_info)):
            out[table] = functools.partial(dimension, table, build)
    return out


def merge_delivery(lake: Lake, playlists: DataFrame, entries: DataFrame,
                   fixes: DataFrame | None) -> frozenset[int] | None:
    """Merge a delivery into the stored silver tables, apply the corrections
    due after it, publish the new silver state and bring gold up to date.
    New snapshots are written beside the ones being read. Returns the buckets of gold that
    were written anew, None for all."""
    current = {t: lake.latest("silver", t) for t in SILVER_TABLES}
    lake.publish_many("silver", changed_silver(lake, current, playlists, entries, fixes))
    touched = [playlists.select(F.col("pid").alias("playlist_id")), entries.select(F.col("pid").alias("playlist_id"))]
    if fixes is not None:
        touched.append(fixes.select("playlist_id"))
    return refresh_gold(lake, functools.reduce(DataFrame.unionAll, touched))


def apply_corrections(lake: Lake, fixes: DataFrame) -> None:
    """Rewrite the corrected buckets of silver playlist_info as the next snapshot."""
    current = {"playlist_info": lake.latest("silver", "playlist_info")}
    lake.publish_many("silver", changed_silver(lake, current, None, None, fixes))


def _fixes_after(fixes: DataFrame, b: int) -> DataFrame:
    return fixes.where(F.col("after_batch") == F.lit(b))


def initial_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build a lake from delivery 1 and return its stored gold summary."""
    lake = Lake(spark, root or new_work_path(spark, "lake"))
    load_initial(lake, feeds.delivery(feeds.playlist_feed(spark, base_dir), 1),
                 feeds.delivery(feeds.entry_feed(spark, base_dir), 1))
    return lake.read("gold", "playlist_info")


def incremental_update(spark: SparkSession, base_dir: str, d: int = 2,
                       root: str | None = None) -> DataFrame:
    """Lake through delivery d - 1 and its corrections, then delivery d merged
    with the corrections entered after it; returns the rebuilt gold summary."""
    lake = Lake(spark, root or new_work_path(spark, "lake"))
    pf, ef = feeds.playlist_feed(spark, base_dir), feeds.entry_feed(spark, base_dir)
    fixes = feeds.playlist_fixes(spark, base_dir)
    load_initial(lake, feeds.delivery(pf, 1), feeds.delivery(ef, 1))
    apply_corrections(lake, _fixes_after(fixes, 1))
    for k in range(2, d + 1):
        merge_delivery(lake, feeds.delivery(pf, k), feeds.delivery(ef, k), _fixes_after(fixes, k))
    return lake.read("gold", "playlist_info")


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks ('added') or holds with another value in any column ('changed')."""
    before = old.select(F.col(key).alias("_key"), F.struct(*old.columns).alias("_before"))
    change = F.when(F.col("_key").isNull(), F.lit("added")).when(
        ~F.col("_before").eqNullSafe(F.struct(*[F.col(c) for c in old.columns])), F.lit("changed"))
    return (new.join(before, F.col(key) == F.col("_key"), "left").select(key, change.alias("change"), *[c for c in new.columns if c != key])
               .where("change IS NOT NULL"))


def refresh_changed_playlists(spark: SparkSession, base_dir: str, d: int = 2, root: str | None = None) -> DataFrame:
    """Merge delivery ``d`` into a lake that holds the earlier ones, and return the playlist summaries that it added
    or changed, for those who keep a copy of them. Untouched buckets are neither written nor compared."""
    lake = Lake(spark, root or new_work_path(spark, "refresh"))
    incremental_update(spark, base_dir, d - 1, lake.root)
    before = lake.latest("gold", "playlist_info")
    fixes = _fixes_after(feeds.playlist_fixes(spark, base_dir), d)
    touched = merge_delivery(lake, feeds.delivery(feeds.playlist_feed(spark, base_dir), d),
                             feeds.delivery(feeds.entry_feed(spark, base_dir), d), fixes)
    return changed_rows(lake.read("gold", "playlist_info", before, buckets=touched),
                        lake.read("gold", "playlist_info", buckets=touched), "playlist_id")


# --- versioned build with resumable steps ------------------------------------------

@dataclass(frozen=True)
class Step:
    kind: str  # "delivery", "fixes" or "rename"
    batch: int = 0
    playlist_id: int | None = None  # of a rename
    playlist_name: str | None = None


def default_steps(batches: Sequence[int]) -> list[Step]:
    """Delivery b, then the corrections entered after b, for each delivery."""
    out = []
    for b in batches:
        out += [Step("delivery", b), Step("fixes", b)]
    return out


def _steps_dir(lake: Lake) -> str:
    return f"{lake.root.rstrip('/')}/_steps"


def manifests(lake: Lake, kind: str) -> dict[int, dict]:
    """Complete manifests of one kind by number. A manifest whose write was stopped is skipped."""
    out = {}
    for name in child_dirs(lake.spark, _steps_dir(lake)):
        found = re.fullmatch(rf"{kind}=(\d+)(-\w+)?", name)
        if found and is_complete(lake.spark, f"{_steps_dir(lake)}/{name}"):
            rows = lake.spark.read.text(f"{_steps_dir(lake)}/{name}").collect()
            out[int(found[1])] = json.loads(rows[0][0])
    return out


def write_manifest(lake: Lake, kind: str, n: int, doc: dict) -> None:
    """Each attempt has a folder of its own, so one that was stopped is never in the way."""
    lake.spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(f"{_steps_dir(lake)}/{kind}={n}-{uuid.uuid4().hex}")


def completed_steps(lake: Lake) -> dict[int, dict]:
    """Manifests of completed steps: step number -> table snapshot numbers."""
    return manifests(lake, "step")


def record_step(lake: Lake, n: int, step: Step, snapshots: dict[str, int], through: int) -> None:
    """``through``: how many steps of the build's list the state covers."""
    write_manifest(lake, "step", n, {"step": n, **dataclasses.asdict(step), "tables": snapshots, "through": through})


def run_step(lake: Lake, snapshots: dict[str, int], step: Step, playlist_feed: DataFrame, entry_feed: DataFrame,
             fixes: DataFrame, before_publish: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, int]:
    """Apply one step to the silver tables of ``snapshots`` and return the snapshots after it."""
    if step.kind == "delivery":
        pl, en = feeds.delivery(playlist_feed, step.batch), feeds.delivery(entry_feed, step.batch)
        changed = (changed_silver(lake, snapshots, pl, en, None, wide=True) if snapshots
                   else whole(silver_from_delivery(pl, en, wide=True)))
    elif step.kind == "fixes":
        due = _fixes_after(fixes, step.batch)
        changed = changed_silver(lake, snapshots, None, None, due, wide=True) if snapshots else {}
    elif step.kind == "rename":
        def rename() -> Part:
            renamed = lake.spark.createDataFrame([(step.playlist_id,)], "playlist_id long")
            return lake.change("silver", "playlist_info", snapshots["playlist_info"], "playlist_id", renamed,
                               lambda current, within: merge.update_where(
                                   current, F.col("playlist_id") == F.lit(step.playlist_id), {"playlist_name": step.playlist_name}))

        changed = {"playlist_info": rename} if snapshots else {}
    else:
        raise ValueError(f"unknown step kind {step.kind!r}")

    def prepared(table: str, part: Part | Callable[[], Part]) -> Part:
        part = part() if callable(part) else part
        return dataclasses.replace(part, rows=before_publish(table, part.rows))

    if before_publish is not None:
        changed = {t: functools.partial(prepared, t, part) for t, part in changed.items()}
    return {**snapshots, **lake.publish_many("silver", changed)}


def bring_gold_up_to_date(lake: Lake, snapshots: dict[str, int], wide: bool = True) -> None:
    """Build gold from these silver snapshots, unless it already stems from them."""
    built = manifests(lake, "gold")
    if not built or built[max(built)]["silver"] != snapshots:
        publish_gold(lake, wide=wide, snapshots=snapshots)
        write_manifest(lake, "gold", max(built, default=0) + 1, {"silver": snapshots})


def build_versioned(lake: Lake, playlist_feed: DataFrame, entry_feed: DataFrame,
                    fixes: DataFrame, steps: Sequence[Step], max_steps: int | None = None,
                    before_publish: Callable[[int, str, DataFrame], DataFrame] | None = None
                    ) -> bool:
    """Apply ``steps`` in order, resuming after the newest completed step.

    After each step every changed silver table is published as a new
    snapshot and the step's manifest (the snapshot of every table) is
    written last; a step without a manifest is redone from the previous
    manifest, and snapshots it left behind are ignored. Gold (the summary
    counting repeated songs, and the wide listing) is published after the
    last step, with a manifest naming the silver snapshots it was built from;
    it is built again unless both of its tables stem from the newest ones. ``max_steps`` stops the run early (to be resumed later);
    ``before_publish`` may wrap each table written. Returns True when the
    build is complete."""
    done = completed_steps(lake)
    last = max(done, default=0)
    snapshots, through = (done[last]["tables"], done[last]["through"]) if done else ({}, 0)
    for n, step in enumerate(steps[through:], start=through + 1):
        if max_steps is not None and n > through + max_steps:
            return False
        last += 1
        snapshots = run_step(lake, snapshots, step, playlist_feed, entry_feed, fixes,
                             before_publish and functools.partial(before_publish, n))
        record_step(lake, last, step, snapshots, n)
    bring_gold_up_to_date(lake, snapshots)
    return True


def versioned_lake_build(spark: SparkSession, base_dir: str, root: str | None = None,
                         max_steps: int | None = None) -> DataFrame:
    """Build a snapshot-versioned lake from all deliveries and corrections and
    return its gold summary (track counts include repeated songs)."""
    lake = Lake(spark, root or new_work_path(spark, "versioned"))
    steps = default_steps(feeds.delivery_numbers(spark, base_dir))
    build_versioned(lake, feeds.playlist_feed(spark, base_dir), feeds.entry_feed(spark, base_dir),
                    feeds.playlist_fixes(spark, base_dir), steps, max_steps=max_steps)
    return lake.read("gold", "playlist_info")


def build_with_direct_update(spark: SparkSession, base_dir: str, playlist_id: int | None = None,
                             name: str = "Updated Playlist Name", root: str | None = None) -> DataFrame:
    """Build the versioned lake with one playlist renamed between deliveries 2 and 3, as a step of its own, and
    return the playlists as they stood after each step. By default the smallest id of both deliveries is renamed."""
    lake = Lake(spark, root or new_work_path(spark, "renamed"))
    playlists, entries = feeds.playlist_feed(spark, base_dir), feeds.entry_feed(spark, base_dir)
    if playlist_id is None:
        playlist_id = playlists.where("batch <= 2").agg(F.min("pid")).first()[0]
    steps = [Step("delivery", 1), Step("delivery", 2), Step("rename", 0, playlist_id, name), Step("delivery", 3)]
    build_versioned(lake, playlists, entries, feeds.playlist_fixes(spark, base_dir), steps)
    states = [lake.read("silver", "playlist_info", done["tables"]["playlist_info"]).select(
                  F.lit(n).alias("step"), "playlist_id", "playlist_name", "description", "collaborative")
              for n, done in sorted(completed_steps(lake).items())]
    return functools.reduce(DataFrame.unionByName, states)


def replay_latest_delivery(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the versioned lake, apply its newest delivery a second time to
    the state recorded right after that delivery's step, and report per
    silver table the rows before and after and how many rows differ: the
    merges are idempotent, so nothing may change."""
    lake = Lake(spark, root or new_work_path(spark, "replay"))
    batches = feeds.delivery_numbers(spark, base_dir)
    pf, ef = feeds.playlist_feed(spark, base_dir), feeds.entry_feed(spark, base_dir)
    build_versioned(lake, pf, ef, feeds.playlist_fixes(spark, base_dir), default_steps(batches))
    last = batches[-1]
    manifests = completed_steps(lake)
    step = max(n for n, m in manifests.items() if m["kind"] == "delivery" and m["batch"] == last)
    before = manifests[step]["tables"]
    current = {t: lake.read("silver", t, n) for t, n in before.items()}
    replayed = merged_silver(current, feeds.delivery(pf, last), feeds.delivery(ef, last), None, wide=True)
    parts = []
    for t in SILVER_TABLES:
        after = lake.publish("silver", t, replayed[t]) if t in replayed else before[t]
        cmp = compare_multisets(lake.read("silver", t, before[t]), lake.read("silver", t, after))
        parts.append(cmp.select(F.lit(t).alias("table_name"),
                                F.col("source_rows").alias("rows_before"),
                                F.col("copy_rows").alias("rows_after"), "differing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diff_tables(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of two states of a table with what happened to them: 'added',
    'removed' or 'changed' (some other column differs, NULLs equal). One full
    outer join on null-safe keys; unchanged keys are left out."""
    cols = [c for c in old.columns if c not in keys]
    o = old.select(*keys, F.struct(*cols).alias("_v"), F.lit(True).alias("_in_old")).alias("o")
    n = new.select(*keys, F.struct(*cols).alias("_v"), F.lit(True).alias("_in_new")).alias("n")
    on = None
    for k in keys:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
        on = c if on is None else on & c
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
               .when(F.col("_in_new").isNull(), F.lit("removed"))
               .when(~F.col("o._v").eqNullSafe(F.col("n._v")), F.lit("changed")))
    return (o.join(n, on, "full")
             .select(*[F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in keys],
                     change.alias("change"))
             .where(F.col("change").isNotNull()))


def snapshot_diff(spark: SparkSession, base_dir: str, table: str = "playlist_info",
                  root: str | None = None) -> DataFrame:
    """Build the versioned lake, then compare the first and the newest
    snapshot of a silver table key by key (time travel between two states)."""
    lake = Lake(spark, root or new_work_path(spark, "diff"))
    build_versioned(lake, feeds.playlist_feed(spark, base_dir), feeds.entry_feed(spark, base_dir),
                    feeds.playlist_fixes(spark, base_dir),
                    default_steps(feeds.delivery_numbers(spark, base_dir)))
    keys = S.KEYS[table]
    return diff_tables(lake.read("silver", table, 1), lake.read("silver", table), keys)


def rewrite_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish silver playlist_info of delivery 1, then rewrite it with the
    corrections entered after delivery 1 as the next snapshot; return the
    newest snapshot read back."""
    lake = Lake(spark, root or new_work_path(spark, "lake"))
    lake.publish("silver", "playlist_info", silver.silver_playlist_info(spark, base_dir, 1))
    apply_corrections(lake, _fixes_after(feeds.playlist_fixes(spark, base_dir), 1))
    return lake.read("silver", "playlist_info")


# --- reference SQL ----------------------------------------------------------------

def lake_state_summary_sql(through: int, count_repeats: bool) -> str:
    """The gold summary of the lake after deliveries and corrections through ``through``."""
    playlists = maintain.state_with_fixes_sql(through, through)
    return gold.summary_sql(playlists, Q.folded_entries(f"batch <= {through}"), count_repeats)


INITIAL_LOAD_SQL = gold.GOLD_PLAYLIST_INFO_SQL

INCREMENTAL_UPDATE_SQL = lake_state_summary_sql(2, count_repeats=False)

VERSIONED_LAKE_BUILD_SQL = lake_state_summary_sql(3, count_repeats=True)

REFRESH_CHANGED_PLAYLISTS_SQL = f"""
WITH o AS ({lake_state_summary_sql(1, count_repeats=False)}), n AS ({lake_state_summary_sql(2, count_repeats=False)})
SELECT n.playlist_id, CASE WHEN o.playlist_id IS NULL THEN 'added' ELSE 'changed' END AS change, n.* EXCLUDE (playlist_id)
FROM n LEFT JOIN o USING (playlist_id) WHERE o.playlist_id IS NULL OR o IS DISTINCT FROM n
"""

REPLAY_LATEST_DELIVERY_SQL = f"""
WITH p AS ({maintain.state_with_fixes_sql(3, 2)}),
e AS ({Q.folded_entries('true')}),
s AS ({Q.merged_dim(Q.silver_songs('true'), 'track_uri')}),
a AS ({Q.merged_dim(Q.silver_albums('true'), 'album_uri')}),
r AS ({Q.merged_dim(Q.silver_artists('true'), 'artist_uri')})
SELECT 'song_info' AS table_name, COUNT(*) AS rows_before, COUNT(*) AS rows_after, 0 AS differing FROM s
UNION ALL SELECT 'album_info', COUNT(*), COUNT(*), 0 FROM a
UNION ALL SELECT 'artist_info', COUNT(*), COUNT(*), 0 FROM r
UNION ALL SELECT 'playlist_info', COUNT(*), COUNT(*), 0 FROM p
UNION ALL SELECT 'playlist_tracks', COUNT(*), COUNT(*), 0 FROM e
"""

SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({Q.silver_playlists('batch = 1')}),
n AS (SELECT *, true AS marker FROM ({maintain.state_with_fixes_sql(3, 3)}))
SELECT * FROM (
  SELECT COALESCE(n.playlist_id, o.playlist_id) AS playlist_id,
         CASE WHEN o.batch IS NULL THEN 'added'
              WHEN n.marker IS NULL THEN 'removed'
              WHEN (o.playlist_name, o.description, o.collaborative)
                   IS DISTINCT FROM (n.playlist_name, n.description, n.collaborative) THEN 'changed'
         END AS change
  FROM o FULL OUTER JOIN n ON o.playlist_id IS NOT DISTINCT FROM n.playlist_id)
WHERE change IS NOT NULL
"""

REWRITE_SNAPSHOT_SQL = maintain.apply_fixes_sql(Q.silver_playlists("batch = 1"), "after_batch = 1")
