"""Parsing weekly CSV exports held as whole-file strings.

Each received file is one row (``file_id, file_name, received_at, content``).
Records and fields are cut with JVM regular expressions implementing RFC 4180
(quoted fields may hold commas, doubled quotes and line breaks), so parsing
runs as JVM expressions with no Python and no shuffle: every file's records
are parsed and typed as one array on the file's own row, then exploded where
they lie.

Rules: lines end in LF or CR LF; one header line, then ten fields by position; text is not trimmed; an
empty field, quoted or not, is null; a file with any line that has not ten
fields (a blank line, text after a closing quote and a quote never closed
included), or whose integer or date field does not parse, is rejected whole. Of
several copies of one ``file_name`` only the latest (``received_at``, then
``file_id``) counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.operators.numbering import next_id, number_rows
from hitparade.schemas import EXPORT_COLUMNS, STAGING

# A record: runs of unquoted characters other than a line end, or quoted sections
# (doubled quotes inside), up to an LF, a CR LF or the end of the content. A quote
# that is never closed runs to the end, where its record fails the field check.
RECORD_PATTERN = r'((?:[^"\r\n]++|\r(?!\n)|"[^"]*+(?:""[^"]*+)*+(?:"|\z))*+)(?:\r?\n|\z)'
# A field with the comma before it: a quoted section or characters other than
# comma and quote, followed by a comma or the record's end.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)(?=,|\z)'

INT_FIELDS = {"rank": "int", "peak_rank": "int", "previous_rank": "int", "weeks_on_chart": "int", "streams": "bigint"}


def _unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble its inner quotes; empty becomes null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def _typed(record: Column) -> Column:
    """One record's ten typed export columns, its line and its ``problem``."""
    fields = record["fields"]
    values = []
    bad = []
    for i, name in enumerate(EXPORT_COLUMNS):
        text = F.get(fields, i)
        if name in INT_FIELDS:
            value = text.try_cast(INT_FIELDS[name])
            bad.append(text.isNotNull() & value.isNull())
        elif name == "end_date":
            value = F.try_to_date(text, "yyyy-MM-dd")
            bad.append(text.isNotNull() & value.isNull())
        else:
            value = text
        values.append(value.cast(STAGING[name].dataType).alias(name))
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    problem = F.when(~record["whole"] | (F.size(fields) != len(EXPORT_COLUMNS)), F.lit("field_count")).when(any_bad, F.lit("bad_value"))
    return F.struct(record["line"].alias("line"), *values, problem.alias("problem"))


def parsed_files(files: DataFrame, *more: Column | str) -> DataFrame:
    """Every file with ``records``: its data records in line order, typed, each with ``problem``
    (null, 'field_count' or 'bad_value'). ``more`` names further columns of ``files`` to keep.

    The records of a file are cut, split into fields and typed inside one array
    expression on the file's row, so each step runs once per record and the
    content never leaves the task that read it.
    """
    pieces = F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 1)
    # The first piece is the header; the last is the empty one after the final record.
    data = F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0)))

    def cut(record: Column, index: Column) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
        used = F.aggregate(found, F.lit(0), lambda total, field: total + F.length(field) + 1)
        return F.struct(
            (index + 1).cast("long").alias("line"),
            (used == F.length(record) + 1).alias("whole"),
            F.transform(found, _unquote).alias("fields"),
        )

    split = F.transform(data, cut)
    return files.select("file_id", "file_name", "received_at", *more, F.transform(split, _typed).alias("records"))


def first_problem(records: Column) -> Column:
    """The first record with a problem (``line, problem``), or null."""
    bad = F.filter(records, lambda r: r["problem"].isNotNull())
    first = F.get(bad, 0)
    return F.when(first.isNotNull(), F.struct(first["line"].alias("line"), first["problem"].alias("problem")))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """One row per record of every parsed file without a problem record:
    ``file_id, received_at, line`` and the ten export columns."""
    records = F.col("records")
    # A file with a bad line explodes a null array, which yields no rows; the
    # records array is referenced only inside the generator, so no filter above
    # it is pushed down with the parsing inlined into it.
    clean = F.when(~F.exists(records, lambda r: r["problem"].isNotNull()), records)
    exploded = parsed.select("file_id", "received_at", F.inline(clean))
    return exploded.select("file_id", "received_at", "line", *EXPORT_COLUMNS)


def latest_copies(files: DataFrame) -> DataFrame:
    """``(file_id, is_latest)`` for every file: false when a later copy of its name exists."""
    meta = files.select("file_id", "file_name", "received_at")
    latest = meta.groupBy("file_name").agg(F.max(F.struct("received_at", "file_id")).alias("_latest"))
    joined = meta.join(latest, "file_name", "inner")
    return joined.select("file_id", (F.col("_latest.file_id") == F.col("file_id")).alias("is_latest"))


def first_copies(files: DataFrame) -> DataFrame:
    """The files without those of which an earlier copy exists."""
    first = files.groupBy("file_name").agg(F.min(F.struct("received_at", "file_id")).alias("_first"))
    return files.join(first.select("_first.file_id"), "file_id", "left_semi")


def export_file_status(files: DataFrame) -> DataFrame:
    """What loading does with every file: ``loaded``, ``superseded`` or ``rejected`` with the first bad line."""
    return parsed_status(parsed_files(files))


def parsed_status(parsed: DataFrame) -> DataFrame:
    """``export_file_status`` of files that are parsed already."""
    per_file = parsed.select(
        "file_id",
        "file_name",
        F.size("records").cast("long").alias("data_lines"),
        first_problem(F.col("records")).alias("_first_bad"),
    )
    joined = per_file.join(latest_copies(parsed), "file_id", "inner")
    status = (
        F.when(~F.col("is_latest"), F.lit("superseded"))
        .when(F.col("_first_bad").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    rejected = status == F.lit("rejected")
    return joined.select(
        "file_id",
        "file_name",
        status.alias("status"),
        "data_lines",
        F.when(rejected, F.col("_first_bad.problem")).alias("reason"),
        F.when(rejected, F.col("_first_bad.line")).cast("long").alias("bad_line"),
    )


def export_load_history(files: DataFrame, order: Sequence[str] = ("received_at", "file_id")) -> DataFrame:
    """Every copy received of every file name, in ``order``, with what loading makes of it.

    ``malformed`` judges each copy as if it were the only one, ``changed`` tells
    whether its content differs from the copy before (null for the first), and
    ``superseded_at`` is when the next one came. ``order`` may name further
    columns of ``files`` where file ids repeat. Contents are compared by their
    SHA-256 digests, so no file's text is shuffled.
    """
    further = [c for c in order if c not in ("received_at", "file_id")]
    parsed = parsed_files(files, F.sha2("content", 256).alias("_digest"), *further)
    slim = parsed.withColumn("malformed", first_problem(F.col("records")).isNotNull()).drop("records")
    copies = Window.partitionBy("file_name").orderBy(*order)
    has_later = F.lead(F.lit(True), 1, False).over(copies)
    status = F.when(has_later, "superseded").when(F.col("malformed"), "rejected").otherwise("loaded")
    return slim.select(
        "file_name",
        F.row_number().over(copies).cast("long").alias("copy"),
        "file_id",
        "received_at",
        status.alias("status"),
        "malformed",
        (F.col("_digest") != F.lag("_digest").over(copies)).alias("changed"),
        F.lead("received_at").over(copies).alias("superseded_at"),
    )


def numbered_rows(parsed: DataFrame, staging: DataFrame) -> DataFrame:
    """Typed rows of the latest copy of every parsed file that has no malformed line, as staging
    rows with their ``file_id``; ids continue after the largest staging id in (received_at,
    file_id, line) order."""
    latest = latest_copies(parsed).where("is_latest").select("file_id")
    rows = accepted_records(parsed.join(latest, "file_id", "left_semi"))
    numbered = number_rows(rows, ["received_at", "file_id", "line"], name="id", start=next_id(staging))
    return numbered.select(*STAGING.fieldNames(), "file_id")


def load_weekly_exports(files: DataFrame, staging: DataFrame) -> DataFrame:
    """``numbered_rows`` of unparsed files, with the staging columns only."""
    return numbered_rows(parsed_files(files), staging).select(*STAGING.fieldNames())


def read_export_files(spark, paths: str | list[str], first_id: int = 1) -> DataFrame:
    """Export CSV files in storage as received-file rows (``file_id, file_name, received_at, content``).

    Each file is read whole (``wholetext``), so a record with a quoted line
    break never straddles two tasks; ``file_name`` is the file's path and
    ``received_at`` its modification time. Ids count from ``first_id`` in
    (received_at, file_name) order. The result feeds ``export_file_status`` and
    ``load_weekly_exports`` exactly as a table of received files does.
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )
    numbered = number_rows(raw, ["received_at", "file_name"], name="file_id", start=first_id)
    return numbered.select("file_id", "file_name", "received_at", "content")
