"""Reading results saved by earlier runs: variant column names and folders of parts."""

from __future__ import annotations

import logging
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger(__name__)

# Where a saved table lacks a canonical column, the first column (in table order)
# whose lower-cased name contains one of these fragments is used instead.
FAVORITES_ALIASES = {
    "user_id": ("user",),
    "genre": (),
    "plays": ("play", "count"),
}
LOYALTY_ALIASES = {
    "user_id": ("user",),
    "loyalty_score": ("loyal", "score"),
}


def conform_columns(
    df: DataFrame, aliases: dict[str, tuple[str, ...]], required: tuple[str, ...] | None = None
) -> DataFrame:
    """Rename variant column names onto canonical ones and keep those columns.

    A canonical name already present is kept as it is.  Otherwise the first
    column whose name contains one of the fragments, ignoring case, takes the
    canonical name.  Required columns that cannot be found fail the job; the
    result has the canonical columns in the order of ``aliases``.  Only the
    schema is inspected, so this adds no work to the plan.
    """
    required = tuple(aliases) if required is None else required
    chosen: dict[str, str] = {}
    taken: set[str] = set()
    for canonical, fragments in aliases.items():
        if canonical in df.columns:
            chosen[canonical] = canonical
            taken.add(canonical)
    for canonical, fragments in aliases.items():
        if canonical in chosen:
            continue
        for name in df.columns:
            if name in taken or name in aliases:
                continue
            if any(fragment in name.lower() for fragment in fragments):
                chosen[canonical] = name
                taken.add(name)
                break
    missing = [c for c in required if c not in chosen]
    if missing:
        raise ValueError(f"cannot find column(s) {missing} among {df.columns}")
    return df.select([F.col(chosen[c]).alias(c) for c in aliases if c in chosen])


# A saved night table's count may be stored under any of these exact names,
# tried in this order.
NIGHT_COUNT_NAMES = ("night_play_count", "night_count", "night_plays", "count")


def conform_saved_night(saved: DataFrame) -> DataFrame:
    """Saved night table with columns ``user_id, night_plays, total_play_count,
    night_play_proportion``.

    The user column is ``user_id`` or else the first column whose name contains
    ``user``, ignoring case; the count is taken from the first present of
    :data:`NIGHT_COUNT_NAMES`.  The count, total and share are optional: a
    missing one is NULL, and the repair then reads a count of 0 and derives or
    zeroes the share.
    """
    users = [c for c in saved.columns if c == "user_id"] or [
        c for c in saved.columns if "user" in c.lower()
    ]
    if not users:
        raise ValueError(f"cannot find a user column among {saved.columns}")
    count = next((c for c in NIGHT_COUNT_NAMES if c in saved.columns), None)

    def optional(name: str | None, dtype: str) -> Column:
        present = name is not None and name in saved.columns
        return F.col(name).cast(dtype) if present else F.lit(None).cast(dtype)

    return saved.select(
        F.col(users[0]).alias("user_id"),
        optional(count, "string").alias("night_plays"),
        optional("total_play_count", "bigint").alias("total_play_count"),
        optional("night_play_proportion", "double").alias("night_play_proportion"),
    )


def conform_saved_loyalty(saved: DataFrame) -> DataFrame:
    """Saved loyalty scores with canonical columns ``user_id, loyalty_score``.

    The user column is ``user_id`` or the first column whose name contains
    ``user``; the score is ``loyalty_score`` or the first column whose name
    contains ``loyal`` or ``score``, ignoring case.
    """
    return conform_columns(saved, LOYALTY_ALIASES).withColumn(
        "loyalty_score", F.col("loyalty_score").try_cast("double")
    )


def conform_saved_favorites(saved: DataFrame) -> DataFrame:
    """Saved favourites with canonical columns ``user_id, genre, plays``.

    Counts read as text (a folder of CSV parts read without a schema) become
    whole numbers; anything that is not one becomes NULL.
    """
    conformed = conform_columns(saved, FAVORITES_ALIASES)
    return conformed.select(
        F.col("user_id").cast("string"),
        F.col("genre").cast("string"),
        F.col("plays").try_cast("bigint").alias("plays"),
    )


def _literal_path(url: str) -> str:
    """The path behind a file's URL, with the characters escaped that a reader takes for patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(url))


def _part_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Reader of headered CSV parts with these columns; quoted values may hold line breaks."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
    )


def _broken_parts(spark: SparkSession, names: tuple[str, ...], files: list[str]) -> set[str]:
    """Those of ``files`` with a row that has more or fewer fields than the header names."""
    mark = next(c for c in ("_malformed", "_malformed_row", "_malformed_row_") if c not in names)
    fields = [StructField(n, StringType(), True) for n in (*names, mark)]
    rows = _part_reader(spark, StructType(fields)).option("columnNameOfCorruptRecord", mark).csv(files)
    broken = (
        rows.select("*", F.col("_metadata.file_path").alias("_part"))
        .where(F.col(mark).isNotNull())
        .groupBy("_part")
        .agg(F.count(F.col(f"`{names[0]}`")))
    )
    # At most one row per part file, as with the headers.
    return {_literal_path(r["_part"]) for r in broken.collect()}


def read_saved_parts(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a saved result stored as headered CSV part files under ``path``.

    Part files may sit in nested folders and may order their columns
    differently.  Columns are aligned by header name, never by position: the
    header of every part is read first (one distributed pass over the text), the
    parts are grouped by header layout, and each layout is read with the
    declared types in its own column order, then all are combined by name.
    Parts whose header does not name exactly the declared columns, and parts with a
    row that has more or fewer fields than the header, are skipped as a whole with a
    warning; finding these takes one more pass.  An empty field is NULL.  Without a ``schema`` every header
    layout is accepted: columns are read as text and combined by name, a
    column missing from some parts being NULL there.

    Fails when the path is missing, when no CSV part lies under it, and when no
    part is readable.
    """
    text = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("ignoreCorruptFiles", True)
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block_start"))
    )
    # The header is the first line of the first block of each file; lines keep
    # their order within a task, so the smallest row id of a file marks it.
    headers = (
        text.where(F.col("block_start") == 0)
        .withColumn("row_id", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(F.min_by("value", "row_id").alias("header"))
    )
    # One row per part file: metadata-sized, so it may come to the driver.
    layouts = headers.collect()
    if not layouts:
        raise FileNotFoundError(f"no non-empty CSV part file under {path}")
    expected = {f.name for f in schema.fields} if schema is not None else None
    by_layout: dict[tuple[str, ...], list[str]] = {}
    for row in layouts:
        names = tuple(n.strip().strip('"') for n in (row["header"] or "").split(","))
        unusable = len(set(names)) != len(names) or not all(names)
        if unusable or (expected is not None and (set(names) != expected or len(names) != len(expected))):
            log.warning("skipping unreadable part %s: header %r", row["file"], row["header"])
            continue
        by_layout.setdefault(names, []).append(_literal_path(row["file"]))
    for names, files in list(by_layout.items()):
        broken = _broken_parts(spark, names, files)
        for file in sorted(broken):
            log.warning("skipping part %s: it has rows that do not fit its header", file)
        by_layout[names] = [f for f in files if f not in broken]
        if not by_layout[names]:
            del by_layout[names]
    if not by_layout:
        raise ValueError(f"no readable CSV part under {path}")
    result = None
    for names, files in sorted(by_layout.items()):
        if schema is not None:
            types = {f.name: f for f in schema.fields}
            layout_schema = StructType([types[n] for n in names])
        else:
            layout_schema = StructType([StructField(n, StringType(), True) for n in names])
        part = _part_reader(spark, layout_schema).csv(files)
        if schema is not None:
            part = part.select([f.name for f in schema.fields])
        result = part if result is None else result.unionByName(part, allowMissingColumns=True)
    return result
