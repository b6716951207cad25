"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs reject whole sources that merely look different. Here every rate
is compared with the spread of its own language and source, taken from quantile
sketches that merge: groups with few documents use their language's sketch, and
small languages the whole corpus's.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.text import WHITE, text_udf, window_hashes, word_hashes

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Rates with the least spread that a group is taken to have, for groups whose documents are all alike.
RATES = {"symbol_rate": 0.01, "repeat_rate": 0.04, "dup_line_rate": 0.01, "word_length": 0.1}
#: Share of a group's documents on either side that its spread leaves out.
TAIL = 0.15
WINDOW = 3


def count_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines seen before, and words in repeated three-word windows."""
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(text)
    chars = int(np.count_nonzero(~WHITE[data] & ((data & 0xC0) != 0x80)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        _, which, times = np.unique(window_hashes(words, WINDOW), return_inverse=True, return_counts=True)
        again = times[which] > 1
        covered = np.zeros(len(words), bool)
        for k in range(WINDOW):
            covered[k : k + len(again)] |= again
        repeated = int(covered.sum())
    return len(words), chars, int(_SYMBOL[data].sum()), len(lines) - len(set(lines)), repeated


def count_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts named in ``COUNTS``; a null text has no words. Columns with these names are replaced."""
    counted = text_udf(lambda: count_text, {c: pa.int64() for c in COUNTS}, f"struct<{','.join(f'{c}:long' for c in COUNTS)}>")
    rows = docs.withColumn("_counts", counted(F.col(text)))
    return rows.withColumns({c: F.col("_counts")[c] for c in COUNTS}).drop("_counts")


def apply_rules(
    counted: DataFrame,
    groups: tuple[str, str] = ("lang", "source"),
    least_words: int = 50,
    most_repeated: int = 50,
    least_documents: int = 200,
    reach: float = 6.0,
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their counts.

    ``base_failed`` marks fewer than ``least_words`` words or more than
    ``most_repeated`` percent of them in repeated windows. The others set their
    group's fences: a rate may exceed the median by ``reach`` times the distance
    between the median and the quantile that leaves out ``TAIL`` of the documents on
    that side (at least the spread in ``RATES``). Null languages and sources are groups like any other. Read
    ``counted`` from a stored table, as it is used twice.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    rated = counted.withColumns(
        {
            "base_failed": (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")),
            "symbol_rate": F.col("n_symbols") / words,
            "repeat_rate": F.col("n_repeat_words") / words,
            "dup_line_rate": F.col("n_dup_lines") / words,
            "word_length": F.col("word_chars") / words,
        }
    )
    first, second = groups
    good = rated.where(~F.col("base_failed"))
    sketch = {r: F.kll_sketch_agg_double(F.col(r).cast("double")).alias(r) for r in RATES}
    merged = {r: F.kll_merge_agg_double(F.col(r)).alias(r) for r in RATES}
    fine = good.groupBy(first, second).agg(F.count(F.lit(1)).alias("n"), *sketch.values())
    coarse = fine.groupBy(first).agg(F.sum("n").alias("n"), *merged.values())
    whole = coarse.agg(*merged.values())
    pick = lambda r: F.when(F.col("f.n") >= least_documents, F.col(f"f.{r}")).when(
        F.col("c.n") >= least_documents, F.col(f"c.{r}")
    ).otherwise(F.col(f"w.{r}"))
    fences = []
    for rate, spread in RATES.items():
        low, mid, high = (F.kll_sketch_get_quantile_double(pick(rate), F.lit(q)) for q in (TAIL, 0.5, 1 - TAIL))
        fences += [
            (mid - reach * F.greatest(mid - low, F.lit(spread))).alias(f"_{rate}_low"),
            (mid + reach * F.greatest(high - mid, F.lit(spread))).alias(f"_{rate}_high"),
        ]
    limits = (
        fine.alias("f")
        .join(coarse.alias("c"), F.col(f"f.{first}").eqNullSafe(F.col(f"c.{first}")))
        .join(F.broadcast(whole).alias("w"))
        .select(F.col(f"f.{first}").alias("_first"), F.col(f"f.{second}").alias("_second"), *fences)
    )
    joined = rated.join(limits, rated[first].eqNullSafe(F.col("_first")) & rated[second].eqNullSafe(F.col("_second")), "left")
    inside = reduce(lambda a, b: a & b, [F.col(r).between(F.col(f"_{r}_low"), F.col(f"_{r}_high")) for r in RATES])
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return joined.withColumn("kept", kept).select(*rated.columns, "kept")
