"""Primary-keyed feature tables kept current by upserts.

A feature table is a catalog view over Parquet folders below the table's base folder. Its primary key,
description and list of folders live in the catalog. Rows are laid out in buckets by a hash of their
key. Parquet has no ``MERGE``, so a change writes the buckets that it touches to a new folder, and the
new view takes these buckets from there and all others from where they lie: the work is in proportion
to what changed.

A change is staged first. Its rows can be read and checked while everyone else still sees the published
table. Publishing replaces the view in one catalog statement, so readers see the old or the new rows,
never a mix, and a change that failed, stopped or was rejected never becomes visible. Only one writer
may change a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.sources.io import ensure_database, quote_ident, quote_literal
from featurekit.sources.storage import write_once

KEYS_PROPERTY = "featurekit.primary_keys"
BASE_PROPERTY = "featurekit.base_path"
BUCKETS_PROPERTY = "featurekit.buckets"
FOLDERS_PROPERTY = "featurekit.folders"
_BUCKET = "featurekit_bucket"
#: A new table gets a bucket for so many rows, within these limits: a merge rewrites whole buckets.
BUCKET_ROWS, FEWEST_BUCKETS, MOST_BUCKETS = 1_000_000, 16, 4_096


class KeyViolationError(ValueError):
    """The input has null or repeated primary keys."""


def as_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_violations(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keys that are null (in any part) or repeated, with their row counts."""
    keys = as_keys(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(any_null | (F.col("n_rows") > 1))
    )


def check_keys(df: DataFrame, keys: str | Sequence[str]) -> None:
    """Fail before anything is written when ``df`` breaks its primary key."""
    bad = key_violations(df, keys).limit(1).collect()
    if bad:
        raise KeyViolationError(f"null or repeated primary key, e.g. {bad[0].asDict()}")


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_ident(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_keys(spark: SparkSession, name: str) -> list[str]:
    """The primary key columns recorded for feature table ``name``."""
    value = _properties(spark, name).get(KEYS_PROPERTY)
    if value is None:
        raise LookupError(f"{name} is not a feature table")
    return value.split(",")


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Record a value with feature table ``name``; later versions keep it."""
    spark.sql(f"ALTER VIEW {quote_ident(name)} SET TBLPROPERTIES ({quote_literal(key)} = {quote_literal(value)})")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A value that ``set_property`` recorded with feature table ``name``, if both exist."""
    return _properties(spark, name).get(key) if spark.catalog.tableExists(name) else None


@dataclass(frozen=True)
class Folder:
    """Some buckets of a feature table, in the folder of the change that wrote them."""

    path: str
    width: int  # how many of the table's columns it holds; later ones were added by later changes
    buckets: frozenset[int]


@dataclass(frozen=True)
class FeatureVersion:
    """One state of a feature table, published or staged."""

    name: str
    keys: tuple[str, ...]
    base: str
    description: str
    buckets: int
    columns: tuple[tuple[str, str], ...]  # names and types
    folders: tuple[Folder, ...]
    properties: tuple[tuple[str, str], ...] = ()  # set by ``set_property``

    def select(self, buckets: frozenset[int] | None = None) -> str:
        """SQL for the rows, or for those in the given buckets."""
        parts = []
        for folder in self.folders:
            wanted = folder.buckets if buckets is None else folder.buckets & buckets
            if not wanted:
                continue
            known = [quote_ident(name) for name, _ in self.columns[: folder.width]]
            added = [f"CAST(NULL AS {kind}) AS {quote_ident(name)}" for name, kind in self.columns[folder.width :]]
            path = folder.path.replace("`", "``")
            numbers = ", ".join(map(str, sorted(wanted)))
            parts.append(f"SELECT {', '.join(known + added)} FROM parquet.`{path}` WHERE {_BUCKET} IN ({numbers})")
        if not parts:
            parts = [f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS {quote_ident(name)}' for name, kind in self.columns)} WHERE false"]
        return " UNION ALL ".join(parts)

    def bucket(self) -> Column:
        """A row's bucket; it equals the number of the partition that ``repartition`` by key gives the row."""
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def touched_by(self, rows: DataFrame) -> frozenset[int]:
        return frozenset(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.select())

    def rewritten(self, rows: DataFrame, touched: frozenset[int]) -> FeatureVersion:
        """Write ``rows``, the whole new contents of the ``touched`` buckets, to a new folder."""
        path = f"{self.base.rstrip('/')}/v-{uuid.uuid4().hex}"
        dealt = rows.repartition(self.buckets, *self.keys).withColumn(_BUCKET, self.bucket())
        dealt.write.mode("errorifexists").partitionBy(_BUCKET).parquet(path)
        kept = [replace(f, buckets=f.buckets - touched) for f in self.folders if f.buckets - touched]
        # A bucket may have lost all its rows.
        stored = rows.sparkSession.read.schema(dealt.schema).parquet(path).select(_BUCKET).distinct()
        written = frozenset(r[0] for r in stored.collect())
        new = [Folder(path, len(rows.columns), written)] if written else []
        return replace(self, columns=tuple(rows.dtypes), folders=(*kept, *new))


def _read_version(spark: SparkSession, name: str) -> FeatureVersion:
    """The published state of feature table ``name``."""
    keys = tuple(table_keys(spark, name))
    props = _properties(spark, name)
    folders = []
    for line in props[FOLDERS_PROPERTY].split():
        folder, width, mask = line.split(":")
        members = frozenset(b for b in range(int(props[BUCKETS_PROPERTY])) if int(mask, 16) >> b & 1)
        folders.append(Folder(f"{props[BASE_PROPERTY].rstrip('/')}/{folder}", int(width), members))
    own = (KEYS_PROPERTY, BASE_PROPERTY, BUCKETS_PROPERTY, FOLDERS_PROPERTY)
    others = tuple((k, v) for k, v in props.items() if k.startswith("featurekit.") and k not in own)
    columns = tuple(spark.table(name).dtypes)
    description = table_description(spark, name) or ""
    return FeatureVersion(name, keys, props[BASE_PROPERTY], description, int(props[BUCKETS_PROPERTY]), columns, tuple(folders), others)


def publish(spark: SparkSession, version: FeatureVersion) -> DataFrame:
    """Make a staged version the one that readers of its table see."""
    folders = " ".join(f"{f.path.rsplit('/', 1)[1]}:{f.width}:{sum(1 << b for b in f.buckets):x}" for f in version.folders)
    properties = dict(version.properties) | {
        KEYS_PROPERTY: ",".join(version.keys),
        BASE_PROPERTY: version.base,
        BUCKETS_PROPERTY: str(version.buckets),
        FOLDERS_PROPERTY: folders,
    }
    listed = ", ".join(f"{quote_literal(k)} = {quote_literal(v)}" for k, v in properties.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_ident(version.name)} COMMENT {quote_literal(version.description)} "
        f"TBLPROPERTIES ({listed}) AS {version.select()}"
    )
    return spark.table(version.name)


def create_feature_table(
    df: DataFrame,
    name: str,
    keys: str | Sequence[str],
    path: str,
    description: str = "",
    database_location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Create a keyed, described feature table at ``path`` loaded with ``df``.

    Null or repeated keys fail before anything is written there. Creating an existing
    table again with the same keys changes nothing; other keys are an error.
    """
    spark = df.sparkSession
    keys = as_keys(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns missing from the frame: {missing}")
    if spark.catalog.tableExists(name):
        existing = table_keys(spark, name)
        if existing != keys:
            raise ValueError(f"{name} exists with primary key {existing}, not {keys}")
        return spark.table(name)
    rows = write_once(df, "feature-rows")
    check_keys(rows, keys)
    parts = name.split(".")
    if len(parts) >= 2:
        ensure_database(spark, parts[-2], database_location)
    if buckets is None:
        buckets = min(max(rows.count() // BUCKET_ROWS, FEWEST_BUCKETS), MOST_BUCKETS)
    empty = FeatureVersion(name, tuple(keys), path, description, buckets, tuple(df.dtypes), ())
    return publish(spark, empty.rewritten(rows, frozenset(range(buckets))))


def upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` by primary key, without side effects.

    A key in the source takes the source value in every column the source has,
    nulls included; a key only in the target keeps its row; nothing is deleted.
    Target columns missing from the source keep their value (null on inserted
    rows); new source columns are appended (null on untouched rows). Repeating
    the merge changes nothing. A type conflict is an error.
    """
    keys = as_keys(keys)
    t_types = dict(target.dtypes)
    s_types = dict(source.dtypes)
    for k in keys:
        if k not in t_types or k not in s_types:
            raise ValueError(f"key column {k} missing from target or source")
    conflicts = {c: (t_types[c], s_types[c]) for c in s_types if c in t_types and t_types[c] != s_types[c]}
    if conflicts:
        raise TypeError(f"type conflict between target and source: {conflicts}")
    new_cols = [c for c in source.columns if c not in t_types]
    out_cols = [*target.columns, *new_cols]
    if set(source.columns) >= set(target.columns):
        # The source replaces whole rows: keep untouched target rows (an anti
        # join, which can broadcast a small source) and add the source rows.
        kept = target.join(source.select(*keys), keys, "left_anti")
        for c in new_cols:
            kept = kept.withColumn(c, F.lit(None).cast(s_types[c]))
        return kept.select(*out_cols).unionByName(source.select(*out_cols))
    # Partial columns: a full outer join with a presence marker, so that a null
    # in the source still overwrites the target.
    s = source.withColumn("__in_source", F.lit(True))
    joined = target.alias("t").join(s.alias("s"), keys, "full")
    in_source = F.col("s.__in_source").isNotNull()
    cols = []
    for c in out_cols:
        if c in keys:
            cols.append(F.col(c))
        elif c in s_types and c in t_types:
            cols.append(F.when(in_source, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c))
        elif c in t_types:
            cols.append(F.col(f"t.`{c}`").alias(c))
        else:
            cols.append(F.col(f"s.`{c}`").alias(c))
    return joined.select(*cols)


def stage_merge(df: DataFrame, name: str) -> FeatureVersion:
    """Upsert ``df`` into feature table ``name`` without publishing the result.

    ``df`` is computed once and must pass the key check. Only buckets that hold one of its keys are
    read and rewritten. New columns are added to the table. ``publish`` makes the result visible.
    """
    spark = df.sparkSession
    version = _read_version(spark, name)
    source = write_once(df, "feature-rows")
    check_keys(source, version.keys)
    # Types are compared before keys are hashed, since equal numbers of two types hash apart.
    upsert(spark.table(name), source, version.keys)
    touched = version.touched_by(source)
    return version.rewritten(upsert(spark.sql(version.select(touched)), source, version.keys), touched)


def merge_features(df: DataFrame, name: str, check: Callable[[DataFrame, DataFrame], None] | None = None) -> DataFrame:
    """Upsert ``df`` into feature table ``name`` and publish the new version.

    ``check`` may compare the published rows with the merged ones before anyone sees these, and stop
    the change by raising an error. A failure at any step leaves the published table as it was.
    """
    spark = df.sparkSession
    version = stage_merge(df, name)
    if check:
        check(spark.table(name), version.rows(spark))
    return publish(spark, version)


def replace_keys(touched: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Give the keys in ``touched`` exactly the given ``rows`` in feature table ``name``.

    Touched keys without a row leave the table; all others keep theirs. The new
    version is published like that of ``merge_features``.
    """
    spark = rows.sparkSession
    version = _read_version(spark, name)
    buckets = version.touched_by(touched)
    target = spark.sql(version.select(buckets))
    kept = target.join(touched.select(*version.keys), list(version.keys), "left_anti").select(*target.columns)
    return publish(spark, version.rewritten(kept.unionByName(rows), buckets))


def table_description(spark: SparkSession, name: str) -> str | None:
    """The description stored with a table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    for r in rows:
        if r["col_name"] == "Comment":
            return r["data_type"]
    return None
