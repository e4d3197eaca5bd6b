"""Quality rules whose cut-offs are chosen with a guarantee on labelled documents.

Fixed rules first reject texts that are very short or repeat themselves.  Of the others,
a document is as bad as its worst measure, and one above its stratum's cut-off is rejected.  The
cut-offs are not set by hand: for every stratum (a language), the documents that are labelled
good and pass the fixed rules are a holdout on which a cut-off's false rejections are
counted, and an exact binomial test tells whether the true rate can be above the risk that is
allowed.  The strictest cut-off that passes is taken.  Cut-offs are tested from the most lenient one
on, stopping at the first failure, so one stratum needs no correction for the number of
cut-offs tried; the error level is divided by the number of strata, so that all chosen cut-offs
keep to the risk together.  All measures share one cut-off, as a test for each would
need several times as many labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.lineage import stored
from forecourt.operators.joins import broadcast_checked

#: Steps of a measure between 0 and 1; cut-offs are whole steps.
STEPS = 200
WINDOW = 8
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Each measure is a share between 0 (fine) and 1 (bad).
MEASURES = {
    "symbol_share": "least(1.0, n_symbols / greatest(n_words, 1))",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "long_word_share": "least(1.0, word_chars / greatest(n_words, 1) / 40)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more, the first one included."""
    runs = len(words) - window + 1
    if runs < 2:
        return 0
    mixed = np.fromiter(map(crc32, words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    key = np.zeros(runs, dtype=np.uint64)
    for i in range(window):
        key = key * np.uint64(0xD1342543DE82EF95) + mixed[i:i + runs]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(runs, dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[:runs] += found
    change[window:] -= found
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """Counts of a UTF-8 text: those of ``COUNTS``, then lines with a word and capital letters A-Z."""
    text = text or b""
    words = text.split()
    shown = text.translate(None, SPACE)
    continued = int(np.count_nonzero((np.frombuffer(shown, np.uint8) & 0xC0) == 0x80))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(shown) - continued, len(shown) - len(shown.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(shown) - len(shown.translate(None, bytes(range(65, 91)))))


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the stratum (``none`` where null), the counts, and the measures in whole steps."""
    schema = "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in (*COUNTS, "n_lines", "n_capitals"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t) for t in batch.column(2).to_pylist()], dtype=np.int64).reshape(-1, 7)
            yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(c) for c in rows.T)],
                                  [c.split()[0] for c in schema.split(", ")])

    read = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("none")), F.col("text").cast("binary"))
    return read.mapInArrow(count, schema).withColumns(
        {name: F.ceil(F.expr(share) * STEPS).cast("int") for name, share in MEASURES.items()})


def may_exceed(rejected: int, good: int, risk: float, level: float) -> bool:
    """Whether a rate above ``risk`` can still explain ``rejected`` of ``good``: exact binomial tail above ``level``."""
    if good == 0:
        return True
    tail = math.fsum(math.exp(math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                              + k * math.log(risk) + (good - k) * math.log1p(-risk))
                     for k in range(rejected + 1))
    return tail > level


def strictest_cutoff(counts: dict[int, int], risk: float, level: float) -> int:
    """The lowest passing cut-off, going down from ``STEPS``, which rejects nothing.

    ``counts`` has the good documents by measure; a document is rejected above the cut-off.
    """
    good, rejected, cutoff = sum(counts.values()), 0, STEPS
    while cutoff > 0:
        rejected += counts.get(cutoff, 0)
        if may_exceed(rejected, good, risk, level):
            break
        cutoff -= 1
    return cutoff


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """``(stratum, cutoff)``: at most ``risk`` of good documents are rejected, with confidence ``1 - error``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  All labelled
    documents that pass the fixed rules count.  They are reduced to counts per stratum and step
    first, and each stratum is then decided on its own from at most
    ``STEPS + 1`` numbers.  A stratum without labelled documents is
    not in the result, and one with too few gets a cut-off that rejects nothing.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    counted = stored(measured.where(f"not ({BASE_FAILED})").join(good, "doc_id", "left_semi")
                     .groupBy("stratum", F.greatest(*MEASURES).alias("step")).count())
    strata = max(1, counted.select("stratum").distinct().count())

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = strictest_cutoff(dict(zip(rows["step"], rows["count"], strict=True)), risk, error / strata)
        return pd.DataFrame({"stratum": rows["stratum"][:1], "cutoff": [cutoff]})

    return counted.groupBy("stratum").applyInPandas(decide, "stratum string, cutoff int")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``base_failed`` is true for fewer than 20 words, or more than 30 % of the
    words in repeated runs.  ``kept`` is false for those and for documents with a measure
    above the cut-off of :func:`choose_cutoffs` for their stratum; ``failed_rules``
    names these measures.  Null and empty texts have no words and fail.  A stratum
    without labels rejects by the fixed rules only.  Repeated rows are judged
    each for itself.
    """
    measured = stored(measure(docs, stratum))
    failed = F.filter(F.array(*[F.when(F.col(name) > F.col("cutoff"), F.lit(name)) for name in MEASURES]),
                      lambda rule: rule.isNotNull())
    return (measured.join(broadcast_checked(choose_cutoffs(measured, labels, risk, error)), "stratum", "left")
            .withColumn("failed_rules", failed)
            .withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .select("doc_id", *COUNTS, "base_failed", "kept", "stratum", "failed_rules"))
