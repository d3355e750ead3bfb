"""Quality rules judged per document and per host.

Every document is measured against plain rules. How often a host's documents
fail each rule says how far the host can be trusted: its failure rate is
shrunk towards the rate of all hosts with a beta prior fitted to the hosts
themselves, so a host with few documents isn't judged on chance. Where a
host's shrunk rate is well above that of all hosts, its documents are held to a
stricter form of that rule; those that pass it are kept whatever their host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.hashing import SPACE, hash_words, shingles, text_runs
from hourcast.llm.storage import written

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANKS = " \t\n\v\f\r"

#: Rules by name: the failing condition for every document, and the stricter one for documents of distrusted hosts.
RULES = {
    "symbols": ("5 * n_symbols > n_words", "10 * n_symbols > n_words"),
    "repeated_lines": ("2 * n_dup_lines > n_lines", "3 * n_dup_lines > n_lines"),
    "repeated_words": ("100 * n_repeat_words > 50 * n_words", "100 * n_repeat_words > 35 * n_words"),
    "word_length": ("word_chars > 12 * n_words or word_chars < 2 * n_words", "word_chars > 11 * n_words or 2 * word_chars < 5 * n_words"),
}


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        out = np.zeros((6, len(text)), np.int64)
        for row, offsets, data in text_runs(text):
            rows = slice(row, row + len(offsets) - 1)
            words = hash_words(offsets, data, lower=False)
            out[0, rows] = np.diff(words.first)
            out[1, rows] = _count(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
            out[2, rows] = _count(_SYMBOL[data], offsets)
            windows, first = shingles(words, 3)
            for i in range(len(offsets) - 1):
                n = int(out[0, row + i])
                if n > 3:
                    out[4, row + i] = repeated_words(windows[first[i]:first[i + 1]], n)
        for i, value in enumerate(text.to_pylist()):
            lines = [x for x in (value or "").split("\n") if x.strip(_BLANKS)]
            out[3, i], out[5, i] = len(lines) - len(set(lines)), len(lines)
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, out)], [*kept, *MEASURES, "n_lines"])


def repeated_words(windows: np.ndarray, n_words: int) -> int:
    """Words of a text that lie in a 3-word window found twice or more in it."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n_words, bool)
    for i in range(3):
        covered[i:i + len(windows)] |= twice
    return int(covered.sum())


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``) with the measures of each whole text in place of the text."""
    narrow = docs.select("doc_id", "source", "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in narrow.schema if f.name != "text")
    return narrow.mapInArrow(_measure, f"{kinds}, " + ", ".join(f"{m} long" for m in (*MEASURES, "n_lines")))


def _distrusted(measured: DataFrame, distrust: float) -> DataFrame:
    """For each host, whether its shrunk failure rate of every rule is over ``distrust`` times that of all documents."""
    hosts = measured.where("n_words > 0").groupBy("source").agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(common)).alias(rule) for rule, (common, _) in RULES.items())
    )
    # the hosts' own rates give the prior: its mean, and how many documents it weighs
    priors = hosts.agg(*(
        F.struct(
            F.coalesce(F.sum(rule) / F.sum("n"), F.lit(0.0)), F.coalesce(F.var_samp(F.col(rule) / F.col("n")), F.lit(0.0))
        ).alias(rule) for rule in RULES
    )).first()

    def shrunk(rule: str) -> Column:
        mean, spread = priors[rule]
        weight = max(1.0, mean * (1 - mean) / max(spread, 1e-6) - 1)
        rate = (F.col(rule) + mean * weight) / (F.col("n") + weight)
        return (rate > distrust * mean).alias(f"distrusts_{rule}")

    return hosts.select(F.col("source").alias("host"), *map(shrunk, RULES))


def judge_documents(docs: DataFrame, distrust: float = 2.0) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``docs`` needs ``doc_id``, ``source`` (the host) and ``text``; other columns
    are ignored. ``base_failed``: fewer than 50 words, or more than half of them
    in repeated 3-word windows. Otherwise a document is rejected if it fails a
    rule's common form, or its stricter form where the host's shrunk failure
    rate of that rule exceeds ``distrust`` times the rate of all documents. A null or blank text has no words
    and fails; documents without a source are one host; repeated rows are
    judged alike; an empty table gives an empty result.
    """
    measured = written(measure_texts(docs), "measures")
    hosts = _distrusted(measured, distrust)
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    failed = " or ".join(f"({common}) or (coalesce(distrusts_{rule}, false) and ({strict}))" for rule, (common, strict) in RULES.items())
    return measured.join(hosts, measured.source.eqNullSafe(hosts.host), "left").select(
        "doc_id", *MEASURES, base_failed.alias("base_failed"), (~base_failed & ~F.expr(failed)).alias("kept"), "source",
    )
