"""What belongs together: ids of one song, songs typical of a title word, artists heard side by side.

Fractions are ranked by whole numbers: ``part / whole`` is scaled by 10^18 and rounded down, which keeps
equal fractions equal and different ones apart as long as counts stay below 10^9.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import analytics, maintain, similarity
from strata.plans import sqltext as Q
from strata.sources import feeds


def exact_share(part: Column, whole: Column) -> Column:
    """``part / whole``, at most 1, as a number of 10^-18 parts."""
    return F.call_function("div", part.cast("decimal(19,0)") * F.lit(10 ** 18).cast("decimal(19,0)"), whole.cast("decimal(19,0)"))


def _first(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)


# --- ids of the same song --------------------------------------------------------------

def same_songs(songs: DataFrame, playlists: DataFrame) -> DataFrame:
    """(track_uri, main_track_uri, ids, playlists) of every id that shares artist and normalised title with another. The id in
    most playlists speaks for its group, of several the smallest. ``playlists`` counts those that hold each id."""
    named = (songs.where("song_name IS NOT NULL AND artist_uri IS NOT NULL")
                  .select("track_uri", "artist_uri", analytics.normalised_title(F.col("song_name")).alias("title")).where("title <> ''")
                  .join(playlists, "track_uri", "left").fillna(0, ["playlists"]))
    groups = (named.groupBy("artist_uri", "title")
                   .agg(F.count(F.lit(1)).alias("ids"), F.min(F.struct(-F.col("playlists"), "track_uri")).alias("_main")).where("ids > 1"))
    return named.join(groups, ["artist_uri", "title"]).select(
        "track_uri", F.col("_main.track_uri").alias("main_track_uri"), "ids", "playlists")


def same_song_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return same_songs(maintain.merge_song_dim(spark, base_dir),
                      analytics.track_playlist_counts(analytics.current_entries(spark, base_dir)))


# --- songs typical of a title word --------------------------------------------------------

def typical_songs(titles: DataFrame, sets: DataFrame, min_playlists: int = 5, min_together: int = 3, n: int = 10) -> DataFrame:
    """For each word in the titles of at least ``min_playlists`` playlists, the ``n`` songs that are most over-represented in
    them. ``titles``: (playlist_id, playlist_name); ``sets``: (playlist_id, track_uri), each pair once. Both are kept
    (memory, then disk), as several steps read them."""
    titles, sets = titles.persist(), sets.persist()
    named = titles.where("playlist_id IS NOT NULL AND playlist_name IS NOT NULL").join(sets.select("playlist_id").distinct(), "playlist_id", "left_semi")
    everyone = named.count()
    words = named.select("playlist_id", F.explode(F.array_distinct(F.split(
        analytics.normalised_title(F.col("playlist_name")), " "))).alias("word")).where("word <> ''")
    common = words.groupBy("word").agg(F.count(F.lit(1)).alias("_word")).where(F.col("_word") >= min_playlists)
    # A song in fewer playlists than must share a word can't qualify for any.
    held = sets.join(named.select("playlist_id"), "playlist_id", "left_semi")
    songs = held.groupBy("track_uri").agg(F.count(F.lit(1)).alias("playlists")).where(F.col("playlists") >= min_together)
    together = (words.join(common.select("word"), "word", "left_semi").join(held.join(songs.select("track_uri"), "track_uri", "left_semi"), "playlist_id")
                     .groupBy("word", "track_uri").agg(F.count(F.lit(1)).alias("word_playlists")).where(F.col("word_playlists") >= min_together))
    found = together.join(songs, "track_uri").join(common, "word")
    # The rest of the lift is the same for all songs of a word.
    best = _first(found, "word", [exact_share(F.col("word_playlists"), F.col("playlists")).desc(), F.col("word_playlists").desc(),
                                  F.col("track_uri").asc()], n)
    lift = (F.col("word_playlists") / F.col("_word")) / (F.col("playlists") / F.lit(everyone))
    return best.select("word", "rank", "track_uri", "word_playlists", "playlists", lift.alias("lift"))


def title_word_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return typical_songs(maintain.playlist_state_with_fixes(spark, base_dir).select("playlist_id", "playlist_name"),
                         similarity.playlist_song_sets(analytics.current_entries(spark, base_dir)))


# --- related artists ------------------------------------------------------------------------

def most_similar_artists(sets: DataFrame, min_common: int = 5, n: int = 10) -> DataFrame:
    """The ``n`` artists whose playlists overlap most with each artist's own, of those with ``min_common`` playlists
    together. ``sets``: (playlist_id, artist_uri), each pair once."""
    pairs = similarity.count_pairs(sets, "artist_uri", min_common)
    x = pairs.items.select(F.col("number").alias("a"), F.col("artist_uri").alias("_x"), F.col("held").alias("_n"))
    y = pairs.items.select(F.col("number").alias("b"), F.col("artist_uri").alias("_y"), F.col("held").alias("_m"))
    either = F.col("_n") + F.col("_m") - F.col("playlists")
    found = pairs.counts.join(x, "a").join(y, "b").select("_x", "_y", F.col("playlists").alias("common_playlists"), either.alias("_either"))
    ends = F.array(F.struct(F.col("_x").alias("artist_uri"), F.col("_y").alias("related_artist_uri")),
                   F.struct(F.col("_y").alias("artist_uri"), F.col("_x").alias("related_artist_uri")))
    both = found.select(F.inline(ends), "common_playlists", "_either")
    best = _first(both, "artist_uri", [exact_share(F.col("common_playlists"), F.col("_either")).desc(), F.col("related_artist_uri").asc()], n)
    return best.select("artist_uri", "rank", "related_artist_uri", "common_playlists", (F.col("common_playlists") / F.col("_either")).alias("similarity"))


def related_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = feeds.entry_feed(spark, base_dir).unionByName(feeds.taste_feed(spark, base_dir))
    entries = maintain.folded_entries(feed)
    return most_similar_artists(entries.where("playlist_id IS NOT NULL AND artist_uri IS NOT NULL").select("playlist_id", "artist_uri").distinct())


# --- reference SQL -----------------------------------------------------------------------------

RELATED_ARTISTS_SQL = f"""
WITH entry_feed AS (SELECT * FROM main.entry_feed UNION ALL SELECT * FROM main.taste_feed),
s AS (SELECT DISTINCT playlist_id, artist_uri FROM ({Q.folded_entries('true')}) WHERE playlist_id IS NOT NULL AND artist_uri IS NOT NULL),
n AS (SELECT artist_uri, COUNT(*) AS n FROM s GROUP BY ALL),
p AS (SELECT a.artist_uri, b.artist_uri AS related, COUNT(*) AS c FROM s a JOIN s b USING (playlist_id)
      WHERE a.artist_uri <> b.artist_uri GROUP BY ALL HAVING COUNT(*) >= 5)
SELECT p.artist_uri, CAST(row_number() OVER (PARTITION BY p.artist_uri ORDER BY c::HUGEINT * 1000000000000000000 // (x.n + y.n - c) DESC, related) AS INTEGER) AS rank,
       related AS related_artist_uri, c AS common_playlists, c / (x.n + y.n - c) AS similarity
FROM p JOIN n x ON x.artist_uri = p.artist_uri JOIN n y ON y.artist_uri = related QUALIFY rank <= 10
"""
