"""Stored snapshot tables whose slices are replaced all at once.

A table is divided into slices by some key columns (``date``, ``run_date``,
``branch`` and ``semester`` ...). New rows are first written to a folder of
their own; then a small version file, which lists the folder of every slice,
makes them the table's rows. A job stopped before that leaves the old table, and
one stopped after it the new one. DataFrames read from an older version stay
valid, so new rows may be computed from the slices they replace.

The key columns are stored with the rows, so blank and missing keys are
different slices and come back as they were. A plain Parquet folder partitioned
by the keys works as a table too; its partitions are the first slices. Read
tables with ``read_stored``: their folder also holds replaced rows, which
``unused_folders`` names for a later clean-up. A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS, RUNS, SLICE = "_versions", "runs", "stored_slice"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

Slice = tuple[dict[str, str | None], str]  # key values as text, and the folder


def _store(spark: SparkSession, path: str):
    """The file system of ``path`` and the path on it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _listed(spark: SparkSession, path: str) -> list[str]:
    store, p = _store(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(p)) if store.exists(p) else []


def _plain_slices(spark: SparkSession, path: str, keys: int, inside: str = "") -> list[Slice]:
    """Partitions of a plain folder, ``keys`` levels deep."""
    found: list[Slice] = []
    for name in _listed(spark, f"{path}/{inside}" if inside else path):
        if "=" in name and not name.startswith(("_", ".")):
            key, value = (unquote(x) for x in name.split("=", 1))
            below = _plain_slices(spark, path, keys - 1, f"{inside}{name}/") if keys > 1 else [({}, f"{inside}{name}")]
            found += [({key: None if value == NO_VALUE else value} | rest, folder) for rest, folder in below]
    return found


def _version(spark: SparkSession, path: str) -> tuple[int, list[Slice] | None]:
    """(number of the newest version, its slices); (0, None) for a plain folder or none."""
    names = [n for n in _listed(spark, f"{path}/{VERSIONS}") if n.endswith(".json")]
    if not names:
        return 0, None
    store, p = _store(spark, f"{path}/{VERSIONS}/{names[-1]}")
    stream = store.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(names[-1].split(".")[0]), [(keys, folder) for keys, folder in json.loads(text)]


def _publish(spark: SparkSession, path: str, number: int, slices: list[Slice]) -> None:
    """Make ``slices`` the table's version ``number``: the file appears whole or not at all."""
    store, draft = _store(spark, f"{path}/{VERSIONS}/.{uuid.uuid4().hex}")
    stream = store.create(draft, False)
    stream.write(bytearray(json.dumps(slices, ensure_ascii=False), "utf-8"))
    stream.close()
    _, final = _store(spark, f"{path}/{VERSIONS}/{number:012d}.json")
    if store.exists(final) or not store.rename(draft, final):
        raise RuntimeError(f"another writer has changed {path} in the meantime")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when something is stored at ``path``."""
    store, p = _store(spark, path)
    return store.exists(p)


def _fits(keys: dict, pattern: dict) -> bool:
    """True if the slice has one of the pattern's values for each key that both name."""
    return all(keys[k] in (v if isinstance(v, (set, list, tuple)) else [v]) for k, v in pattern.items() if k in keys)


def _as_text(pattern: dict) -> dict:
    def text(v):
        return None if v is None else str(v)

    return {k: [text(x) for x in v] if isinstance(v, (set, list, tuple)) else text(v) for k, v in pattern.items()}


def read_stored(spark: SparkSession, path: str, schema: T.StructType, only: dict | None = None) -> DataFrame:
    """The table's rows with its declared schema; a table not yet written reads
    as empty. ``only`` names key values (one or several for a key) and leaves
    out all slices with others, without reading them."""
    number, slices = _version(spark, path)
    empty = spark.createDataFrame([], schema)
    if slices is None:
        if not table_exists(spark, path):
            return empty
        rows = spark.read.schema(schema).parquet(path).select(*schema.names)
        for key, value in (only or {}).items():
            rows = rows.filter(F.col(key).isin(*value) if isinstance(value, (set, list, tuple)) else F.col(key).eqNullSafe(F.lit(value)))
        return rows
    wanted = _as_text(only or {})
    folders = [folder for keys, folder in slices if _fits(keys, wanted)]
    new = [f"{path}/{f}" for f in folders if f.startswith(f"{RUNS}/")]
    plain = [f"{path}/{f}" for f in folders if not f.startswith(f"{RUNS}/")]
    parts = [spark.read.schema(schema).parquet(*new).select(*schema.names)] if new else []
    if plain:
        parts.append(spark.read.schema(schema).option("basePath", path).parquet(*plain).select(*schema.names))
    return parts[0].union(parts[1]) if len(parts) == 2 else parts[0] if parts else empty


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Create an empty table if none exists at ``path``."""
    if not table_exists(spark, path):
        _publish(spark, path, 1, [])


def replace_slice(rows: DataFrame, path: str, keys: list[str], cleared: list[dict] = ()) -> list[dict[str, str | None]]:
    """Replace the stored rows of every key combination present in ``rows``,
    and return these combinations. Without keys the table is one slice.

    Empty ``rows`` change nothing. Slices that fit one of ``cleared`` go even if
    no new rows take their place: ``{"run_date": day}`` clears a day, ``{}`` the
    whole table.
    """
    spark = rows.sparkSession
    run = f"{RUNS}/{uuid.uuid4().hex}"
    named = [F.coalesce(F.concat(F.lit(f"{k}="), F.url_encode(F.col(k).cast("string"))), F.lit(k)) for k in keys]
    rows.withColumn(SLICE, F.concat_ws("&", *named) if keys else F.lit("all")).write.partitionBy(SLICE).parquet(f"{path}/{run}")
    added: list[Slice] = []
    for name in _listed(spark, f"{path}/{run}"):
        if name.startswith(f"{SLICE}="):
            parts = (part.partition("=") for part in unquote(name[len(SLICE) + 1:]).split("&") if keys)
            added.append(({k: unquote_plus(v) if has else None for k, has, v in parts}, f"{run}/{name}"))
    number, slices = _version(spark, path)
    before = _plain_slices(spark, path, max(1, len(keys))) if slices is None else slices
    gone, replaced = [_as_text(p) for p in cleared], [k for k, _ in added]
    after = [s for s in before if s[0] not in replaced and not any(_fits(s[0], p) for p in gone)] + added
    if added or after != before:
        _publish(spark, path, number + 1, after)
    return replaced


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders with rows that the table no longer has, oldest versions included.

    They may be deleted once no job reads an older version any more.
    """
    number, slices = _version(spark, path)
    if slices is None:
        return []
    used = {folder for _, folder in slices}
    runs = [f"{RUNS}/{run}/{name}" for run in _listed(spark, f"{path}/{RUNS}") for name in _listed(spark, f"{path}/{RUNS}/{run}")
            if name.startswith(f"{SLICE}=")]
    depth = len(slices[0][0]) if slices else 1
    return [f"{path}/{f}" for f in [*runs, *(f for _, f in _plain_slices(spark, path, depth))] if f not in used]
