"""Table-wide integrity checks and cascading deletes.

Parquet tables enforce no keys, so the declared primary, unique and foreign
keys and text lengths are checked as jobs before publishing. Counting checks
use partially aggregated ``groupBy``; listing every copy joins the offending
key values back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import null_safe_on
from hitparade.schemas import FOREIGN_KEYS, LENGTH_LIMITS, Tables

UNIQUE_KEYS = [
    ("artists", ["name"]),
    ("record_companies", ["name"]),
    ("weeks_songs", ["song_id", "start_date", "end_date"]),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, n)``: ids held by two or more rows, and one row for null ids."""
    parts = []
    for name, df in tables.items():
        counts = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        bad = counts.where(F.col("id").isNull() | (F.col("n") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id"), "n"))
    return _union(parts)


def _key_value(cols: list[str]) -> F.Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, key_name, key_value, n)`` for unique-key values held by two or more rows."""
    parts = []
    for name, cols in UNIQUE_KEYS:
        df = tables[name]
        filled = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols)))
        counts = filled.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(cols)).alias("key_name"),
                _key_value(cols).alias("key_value"),
                "n",
            )
        )
    return _union(parts)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """``(constraint_name, id, missing_id)`` for non-null foreign keys matching no parent id."""
    parts = []
    for constraint, child, column, parent in FOREIGN_KEYS:
        c = tables[child].where(F.col(column).isNotNull()).select("id", F.col(column).alias("_fk"))
        p = tables[parent].select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull())
        orphans = c.join(p, c["_fk"] == p["_pid"], "left_anti")
        parts.append(
            orphans.select(F.lit(constraint).alias("constraint_name"), "id", F.col("_fk").alias("missing_id"))
        )
    return _union(parts)


def overlong_values(tables: dict[str, DataFrame], limits: dict[str, dict[str, int]] = LENGTH_LIMITS) -> DataFrame:
    """``(table_name, id, column_name, length)`` for text longer than its declared limit."""
    parts = []
    for name, cols in limits.items():
        if name not in tables:
            continue
        df = tables[name]
        checks = F.array_compact(
            F.array(
                *[
                    F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
                    for c, n in cols.items()
                ]
            )
        )
        parts.append(
            df.select(F.lit(name).alias("table_name"), "id", F.explode(checks).alias("v")).select(
                "table_name", "id", "v.column_name", "v.length"
            )
        )
    return _union(parts)


def _every_copy(df: DataFrame, cols: list[str], extra_filter=None) -> DataFrame:
    """Rows of ``df`` whose ``cols`` value is held by two or more rows (nulls equal)."""
    base = df if extra_filter is None else df.where(extra_filter)
    repeated = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    b, r = base.alias("b"), repeated.alias("r")
    return b.join(r, null_safe_on(b, r, cols), "left_semi")


def warehouse_integrity_audit(tables: Tables) -> DataFrame:
    """``(check, table_name, row_id, detail)``: every key, reference and length violation."""
    t = tables.as_dict()
    parts = []
    for name, df in t.items():
        ids = df.select("id")
        pk = _every_copy(ids, ["id"], F.col("id").isNotNull()).unionByName(ids.where(F.col("id").isNull()))
        parts.append(
            pk.select(
                F.lit("primary_key").alias("check"),
                F.lit(name).alias("table_name"),
                F.col("id").alias("row_id"),
                F.lit(f"{name}.id").alias("detail"),
            )
        )
    for name, cols in UNIQUE_KEYS:
        df = t[name]
        filled = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        copies = _every_copy(df.select("id", *cols), cols, F.expr(filled))
        detail = f"{name}.{cols[0]}" if len(cols) == 1 else f"{name}({','.join(cols)})"
        parts.append(
            copies.select(
                F.lit("unique").alias("check"),
                F.lit(name).alias("table_name"),
                F.col("id").alias("row_id"),
                F.lit(detail).alias("detail"),
            )
        )
    orphans = orphan_references(t)
    parts.append(
        orphans.select(
            F.lit("foreign_key").alias("check"),
            F.split("constraint_name", r"\.").getItem(0).alias("table_name"),
            F.col("id").alias("row_id"),
            F.col("constraint_name").alias("detail"),
        )
    )
    long = overlong_values(t)
    parts.append(
        long.select(
            F.lit("length").alias("check"),
            "table_name",
            F.col("id").alias("row_id"),
            F.concat_ws(".", "table_name", "column_name").alias("detail"),
        )
    )
    return _union(parts)


def blocking_violations(audit: DataFrame) -> DataFrame:
    """The audit rows that must stop a publish: primary and foreign key violations."""
    return audit.where(F.col("check").isin("primary_key", "foreign_key"))


def _not_equal(column: str, value: int):
    return F.col(column).isNull() | (F.col(column) != F.lit(value))


def delete_label_cascade(tables: Tables, label_id: int) -> Tables:
    """Delete a label, its songs and their credits and facts; artists stay."""
    doomed = tables.songs.where(F.col("record_company_id") == F.lit(label_id)).select(F.col("id").alias("_gone"))
    songs = tables.songs.where(_not_equal("record_company_id", label_id))
    credits = tables.song_artist.join(doomed, tables.song_artist["song_id"] == doomed["_gone"], "left_anti")
    facts = tables.weeks_songs.join(doomed, tables.weeks_songs["song_id"] == doomed["_gone"], "left_anti")
    labels = tables.record_companies.where(_not_equal("id", label_id))
    return tables.with_(record_companies=labels, songs=songs, song_artist=credits, weeks_songs=facts)


def delete_artist_cascade(tables: Tables, artist_id: int) -> Tables:
    """Delete an artist and its credits; songs and facts stay."""
    return tables.with_(
        artists=tables.artists.where(_not_equal("id", artist_id)),
        song_artist=tables.song_artist.where(_not_equal("artist_id", artist_id)),
    )


def surviving_row_ids(tables: Tables) -> DataFrame:
    """``(table_name, id)`` of every row of the five tables."""
    return _union(
        [df.select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id")) for name, df in tables.as_dict().items()]
    )
