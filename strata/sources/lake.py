"""The lake's storage: numbered snapshots of whole tables.

A table lives at ``{root}/{layer}/{table}``. Every write publishes a new
directory ``snapshot=N`` beside the earlier ones and never touches a
directory that is being read. Spark's job commit writes ``_SUCCESS`` last,
so readers take the highest-numbered snapshot that has it; a partly written
snapshot is never read and earlier snapshots stay readable (time travel).

A table that is merged into is split into buckets by a hash of its key. Then a
snapshot holds only the buckets that a merge touched, and ``_buckets-N.json``, written
before it, names the earlier snapshot that each other bucket comes from. So a small
delivery writes little, whatever the size of the table. Rows erased from stored
snapshots leave new copies of the buckets that held them under ``erased=N``, which readers
take instead of the old ones.

Folders are only ever removed by the ``Lake`` object that wrote them. Those that an earlier
run wrote are left where they are, unread, and listed by ``unused``.

File system access goes through Hadoop's ``FileSystem`` of the session, so
the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import functools
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas as S

SNAPSHOT_DIR = re.compile(r"^snapshot=(\d+)$")
BUCKET = "_bucket"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and work tables:
    ``spark.checkpoint.dir``. Only a local session without one gets a fresh
    temporary folder; a cluster without it is an error."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return f"{shared_dir(spark)}/strata-{name}-{uuid.uuid4().hex[:12]}"


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(self.conf)

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def exists(self, p=None) -> bool:
        return bool(self.fs.exists(p if p is not None else self.path))

    def list_dirs(self) -> list[str]:
        if not self.exists():
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path) if s.isDirectory()]

    def numbered_files(self, name: str) -> list[int]:
        """The numbers N of all files ``{name}-N.json``, ascending."""
        names = [s.getPath().getName() for s in self.fs.listStatus(self.path)] if self.exists() else []
        return sorted(int(m[1]) for m in (re.fullmatch(rf"{name}-(\d+)\.json", n) for n in names) if m)

    def write_json(self, name: str, doc: dict) -> None:
        """Write a new file; an existing one is an error."""
        out = self.fs.create(self.child(name), False)
        out.write(bytearray(json.dumps(doc).encode()))
        out.close()

    def read_json(self, name: str) -> dict:
        stream = self.fs.open(self.child(name))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme and authority, as Spark lists files."""
    fs = _FS(spark, path)
    return str(fs.fs.makeQualified(fs.path).toString()).rstrip("/")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    return _FS(spark, path).list_dirs()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` exists)."""
    fs = _FS(spark, path)
    return fs.exists(fs.child("_SUCCESS"))


def snapshot_numbers(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    """All snapshot numbers of a table with whether each is complete."""
    fs = _FS(spark, table_dir)
    out = []
    for name in fs.list_dirs():
        m = SNAPSHOT_DIR.match(name)
        if m:
            out.append((int(m.group(1)), fs.exists(fs.child(f"{name}/_SUCCESS"))))
    return sorted(out)


def latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    complete = [n for n, ok in snapshot_numbers(spark, table_dir) if ok]
    return complete[-1] if complete else None


def snapshot_path(table_dir: str, n: int) -> str:
    return f"{table_dir}/snapshot={n}"


def read_snapshot(spark: SparkSession, table_dir: str, n: int | None = None,
                  fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read snapshot ``n`` of a table, or the newest complete one."""
    if n is None:
        n = latest_snapshot(spark, table_dir)
        if n is None:
            raise FileNotFoundError(f"no complete snapshot under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(snapshot_path(table_dir, n))


def _next_number(spark: SparkSession, table_dir: str) -> int:
    taken = [n for n, _ in snapshot_numbers(spark, table_dir)] + _FS(spark, table_dir).numbered_files("_buckets")
    return max(taken, default=0) + 1


def publish_snapshot(spark: SparkSession, df: DataFrame, table_dir: str,
                     fmt: str = "parquet") -> int:
    """Write ``df`` as the next snapshot of a table and return its number.
    The number follows every existing snapshot, complete or not, so a
    directory is never written twice."""
    n = _next_number(spark, table_dir)
    df.write.format(fmt).mode("errorifexists").save(snapshot_path(table_dir, n))
    return n


@dataclass(frozen=True)
class Part:
    """New rows of a bucketed table. They replace the ``touched`` buckets of the snapshot ``base``, which gives
    all others; by default they are the whole table. ``key`` is the column that buckets go by. Rows of a large table can be
    written ``in_place``, by the tasks that hold them: they don't move once more, but each task adds a file to every
    bucket that it has rows of."""

    rows: DataFrame
    key: str
    touched: frozenset[int] | None = None
    base: int | None = None
    in_place: bool = False


@dataclass
class Lake:
    """A lake root with silver and gold layers of snapshot-versioned tables.
    ``buckets``: how many a new table is split into; choose it so that one holds a few GB."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    buckets: int = 8
    _written: set[str] = field(default_factory=set, repr=False)

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def publish(self, layer: str, table: str, df: DataFrame | Part | Callable[[], Part],
                fmt: str | None = None) -> int:
        """Publish a table's next snapshot and return its number. A ``Part`` that touches no bucket publishes nothing."""
        if callable(df):
            df = df()
        if isinstance(df, Part):
            return self._publish_part(self.table_dir(layer, table), df)
        return publish_snapshot(self.spark, df, self.table_dir(layer, table), fmt or self.fmt)

    def _publish_part(self, folder: str, part: Part) -> int:
        if part.touched is not None and not part.touched:
            return part.base
        return self._publish_buckets(folder, part)

    def restore(self, layer: str, table: str, n: int) -> int:
        """Make snapshot ``n`` of a bucketed table the newest one again, without writing any of its rows."""
        folder = self.table_dir(layer, table)
        if n == latest_snapshot(self.spark, folder):
            return n
        return self._publish_buckets(folder, Part(self.read(layer, table, n).limit(0), S.BUCKET_KEYS[table], frozenset(), n))

    def _publish_buckets(self, folder: str, part: Part) -> int:
        files, n, count, carried = _FS(self.spark, folder), _next_number(self.spark, folder), self.buckets, {}
        if part.touched is not None:
            count, origins = self._origins(folder, part.base)
            carried = {b: m for b, m in origins.items() if b not in part.touched}
        files.write_json(f"_buckets-{n}.json", {"buckets": count, "schema": part.rows.schema.jsonValue(), "carried": carried})
        rows = part.rows.withColumn(BUCKET, bucket_of(part.key, count))
        if not part.in_place:  # Buckets of very different sizes are split and joined to files of a fitting size.
            rows = rows.hint("rebalance", F.col(BUCKET))
        self._write(rows, [BUCKET], snapshot_path(folder, n))
        return n

    def _write(self, rows: DataFrame, parts: list[str], path: str) -> None:
        rows.write.format(self.fmt).mode("errorifexists").option("compression", "zstd").partitionBy(*parts).save(path)
        self._written.add(path)

    def publish_many(self, layer: str, tables: dict[str, DataFrame | Part | Callable[[], Part]],
                     fmt: str | None = None) -> dict[str, int]:
        """Publish several tables of a layer, each as its next snapshot. The
        writes are independent Spark jobs submitted together, so the
        scheduler runs them side by side instead of leaving executors idle
        between small jobs. Every write is waited for; if one fails, its
        error is raised and the others' snapshots are complete but not yet
        named by any step manifest."""
        if len(tables) <= 1:
            return {t: self.publish(layer, t, df, fmt) for t, df in tables.items()}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {t: pool.submit(self.publish, layer, t, df, fmt) for t, df in tables.items()}
        return {t: f.result() for t, f in futures.items()}

    def read(self, layer: str, table: str, n: int | None = None, fmt: str | None = None,
             schema: T.StructType | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Snapshot ``n`` of a table, or the newest one; of a bucketed table, on request, some buckets only."""
        folder = self.table_dir(layer, table)
        n = n or latest_snapshot(self.spark, folder)
        if n in _FS(self.spark, folder).numbered_files("_expired"):
            raise FileNotFoundError(f"snapshot {n} of {folder} has expired")
        count, origins = self._origins(folder, n)
        if count is None:
            return read_snapshot(self.spark, folder, n, fmt or self.fmt, schema)
        wanted = origins if buckets is None else {b: origins[b] for b in buckets}
        stored = T.StructType.fromJson(_FS(self.spark, folder).read_json(f"_buckets-{n}.json")["schema"])
        return self._read_places(folder, [(m, b) for b, m in sorted(wanted.items())], schema or stored)

    def _read_places(self, folder: str, places: list[tuple[int, int]], schema: T.StructType) -> DataFrame:
        stored = self._stored(folder)
        paths = [stored[p] for p in places if p in stored]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(self.fmt).load(paths)

    def bucket_count(self, layer: str, table: str, n: int) -> int | None:
        """How many buckets a snapshot's table has; None if it isn't split."""
        return self._origins(self.table_dir(layer, table), n)[0]

    def _origins(self, folder: str, n: int | None) -> tuple[int | None, dict[int, int]]:
        """The number of buckets of a snapshot, and for each the snapshot that holds its rows."""
        files, name = _FS(self.spark, folder), f"_buckets-{n}.json"
        if n is None or not files.exists(files.child(name)):
            return None, {}
        found = files.read_json(name)
        return found["buckets"], {b: found["carried"].get(str(b), n) for b in range(found["buckets"])}

    def _erasures(self, folder: str) -> list[tuple[int, set[tuple[int, int]]]]:
        """Completed erasures in order, with the (snapshot, bucket) pairs that each wrote anew."""
        files = _FS(self.spark, folder)
        return [(e, {tuple(p) for p in files.read_json(f"_erased-{e}.json")["places"]})
                for e in files.numbered_files("_erased") if is_complete(self.spark, f"{folder}/erased={e}")]

    def _stored(self, folder: str) -> dict[tuple[int, int], str]:
        """Where the rows of each bucket written by each snapshot lie now. Buckets without rows have no place."""
        def inside(path: str, name: str) -> dict[int, str]:
            return {int(d.split("=")[1]): f"{path}/{d}" for d in child_dirs(self.spark, path) if d.startswith(f"{name}=")}

        found = {(n, b): p for n, ok in snapshot_numbers(self.spark, folder) if ok
                 for b, p in inside(snapshot_path(folder, n), BUCKET).items()}
        for e, places in self._erasures(folder):
            found = {place: p for place, p in found.items() if place not in places}
            found |= {(n, b): p for n, of_snapshot in inside(f"{folder}/erased={e}", "_snapshot").items()
                      for b, p in inside(of_snapshot, BUCKET).items()}
        return found

    def change(self, layer: str, table: str, n: int, key: str, keys: DataFrame,
               merge: Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame]) -> Part:
        """The next state of snapshot ``n`` where only the buckets of ``keys``, a table with the column ``key``, change.
        ``merge`` gets their rows, and a filter that keeps the rows of another table that belong to them."""
        count = self.bucket_count(layer, table, n)
        if count is None:
            return Part(merge(self.read(layer, table, n), lambda rows: rows), key)
        touched = frozenset(r[0] for r in keys.select(bucket_of(key, count)).distinct().collect())
        current = self.read(layer, table, n, buckets=touched)
        return Part(merge(current, lambda rows: rows.where(bucket_of(key, count).isin(list(touched)))), key, touched, n)

    def erase(self, layer: str, table: str, key: str, values: DataFrame) -> None:
        """Take the rows whose ``key`` is in ``values``, a table with that column, out of every stored snapshot of a
        bucketed table. Only the buckets that hold such rows are written anew. Each snapshot keeps its number. If it is
        stopped, running it again finishes it."""
        folder = self.table_dir(layer, table)
        files, stored, by_snapshot = _FS(self.spark, folder), self._stored(folder), {}
        if any(not files.exists(files.child(f"_buckets-{n}.json")) for n, ok in snapshot_numbers(self.spark, folder) if ok):
            raise ValueError(f"{folder} has snapshots without buckets; rows can't be erased from them")
        for count in {self._origins(folder, n)[0] for n, _ in stored}:
            touched = {r[0] for r in values.select(bucket_of(key, count)).distinct().collect()}
            for n, b in stored:
                if b in touched and self._origins(folder, n)[0] == count:
                    by_snapshot.setdefault(n, []).append((n, b))
        tables = []
        for n, places in sorted(by_snapshot.items()):
            count, schema = self._origins(folder, n)[0], files.read_json(f"_buckets-{n}.json")["schema"]
            tables.append(self._read_places(folder, places, T.StructType.fromJson(schema))
                              .withColumns({"_snapshot": F.lit(n), BUCKET: bucket_of(key, count)}))
        if tables:
            rows, gone = functools.reduce(DataFrame.unionByName, tables), values.select(key).distinct()
            places = rows.join(gone, key, "left_semi").select("_snapshot", BUCKET).distinct().collect()
            if places:
                e = max(files.numbered_files("_erased"), default=0) + 1
                files.write_json(f"_erased-{e}.json", {"places": [tuple(p) for p in places]})
                held = functools.reduce(Column.__or__, [(F.col("_snapshot") == n) & (F.col(BUCKET) == b) for n, b in places])
                self._write(rows.where(held).join(gone, key, "left_anti"), ["_snapshot", BUCKET], f"{folder}/erased={e}")
        self.remove(self.unused(layer, table))

    def unused(self, layer: str, table: str, kept: Iterable[int] | None = None) -> list[str]:
        """Folders of a bucketed table that no snapshot reads, or none of the ``kept`` ones: buckets replaced by an
        erasure, and snapshots that only dropped states need."""
        folder = self.table_dir(layer, table)
        numbers = [n for n, ok in snapshot_numbers(self.spark, folder) if ok]
        needed = {(m, b) for n in (numbers if kept is None else kept) for b, m in self._origins(folder, n)[1].items()}
        read = {p for place, p in self._stored(folder).items() if place in needed}
        held = [snapshot_path(folder, n) for n in numbers]
        held += [f"{folder}/erased={e}/{d}" for e, _ in self._erasures(folder) for d in child_dirs(self.spark, f"{folder}/erased={e}")]
        return [f"{path}/{d}" for path in held for d in child_dirs(self.spark, path)
                if d.startswith(f"{BUCKET}=") and f"{path}/{d}" not in read]

    def expire(self, layer: str, table: str, kept: Iterable[int]) -> int:
        """Give up all snapshots of a bucketed table but the ``kept`` ones, and return how many folders went. A snapshot is
        marked before anything of it goes, so a stop at any point leaves it unreadable or whole."""
        files, kept = _FS(self.spark, self.table_dir(layer, table)), set(kept)
        gone = {n for n in files.numbered_files("_buckets") if n not in kept}
        for n in sorted(gone.difference(files.numbered_files("_expired"))):
            files.write_json(f"_expired-{n}.json", {})
        return self.remove(self.unused(layer, table, kept))

    def remove(self, paths: Iterable[str]) -> int:
        """Delete folders that this object wrote, and return how many. Others are left alone."""
        own = [p for p in paths if any(p.startswith(f"{w}/") for w in self._written)]
        for p in own:
            files = _FS(self.spark, p)
            files.fs.delete(files.path, True)
        return len(own)

    def latest(self, layer: str, table: str) -> int | None:
        return latest_snapshot(self.spark, self.table_dir(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.latest(layer, table) is not None

    def rewrite(self, layer: str, table: str, transform) -> int:
        """Read the newest snapshot, transform it and publish the result as
        the next snapshot. If the transform or the write fails, the previous
        snapshot stays the one read."""
        current = self.read(layer, table)
        return self.publish(layer, table, transform(current))


def bucket_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
