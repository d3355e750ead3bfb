"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words of digits, letters a-z and characters
beyond ASCII. The automaton holds every window of 13 consecutive words of the
benchmark items, so one pass over a text finds all of them; hits are mapped
back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Item text per automaton; larger benchmarks are searched for in several passes. Bounds a worker's memory.
BLOCK_CHARS = 1 << 18
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_SPANS = "spans array<struct<start: int, end: int>>"


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str | None], ...], width: int) -> ahocorasick.Automaton:
    """Windows, blank before and after each word, with their number of words and the items that hold them."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for name, text in items:
        words = normalised_words(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            window = words[i:i + width]
            held = windows.setdefault(b" ".join([b"", *window, b""]).decode(), (len(window), set()))
            if name is not None:
                held[1].add(name)
    found = ahocorasick.Automaton()
    for window, (n, names) in windows.items():
        found.add_word(window, (n, tuple(names)))
    found.make_automaton()
    return found


def _scan(batches: Iterator[pa.RecordBatch], items: tuple, width: int, last: bool) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(items, width)
    for batch in batches:
        hits, names = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
        texts, n_words, n_hit, spans = batch.column("text").to_pylist(), [], [], []
        for i, text in enumerate(texts):
            words = normalised_words(text)
            n_words.append(len(words))
            line = b" ".join([b"", *words, b""]).decode()
            matches = list(automaton.iter(line)) if len(automaton) else []
            if matches:
                blanks = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
                after = np.searchsorted(blanks, [end for end, _ in matches])
                hits[i] = hits[i] + [x for stop, (_, (n, _)) in zip(after.tolist(), matches) for x in (stop - n, stop)]
                names[i] = sorted({*names[i], *(name for _, (_, held) in matches for name in held)})
            if last:
                ranges = _merged(hits[i])
                n_hit.append(sum(stop - start for start, stop in ranges))
                at = [m.span() for m in _WORD.finditer(text)] if ranges else []
                spans.append([{"start": at[start][0], "end": at[stop - 1][1]} for start, stop in ranges])
        out = {c: batch.column(c) for c in batch.schema.names}
        out["hits"], out["items"] = pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))
        if last:
            del out["hits"], out["text"]
            out["n_words"], out["n_hit"] = pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())
            out["spans"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        yield pa.RecordBatch.from_arrays(list(out.values()), list(out))


def _merged(bounds: list[int]) -> list[tuple[int, int]]:
    """Word ranges, given as alternating starts and stops, without overlaps and in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(zip(bounds[::2], bounds[1::2])):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Look for every benchmark window in every whole document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored. An item with fewer than ``width`` words, but not
    none, is one window. Returns one row per input row: ``doc_id``, ``items``
    (sorted ids of the items found), ``n_words``, ``n_hit`` (words inside any
    found window) and ``spans`` (those stretches in the original text, in
    characters). A null text has no words; an item without an id counts for
    hits but isn't named; repeated rows stay repeated.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where("length(text) > 0")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    out = docs.select("doc_id", "text", F.expr("cast(array() as array<int>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"))
    kind = out.schema["doc_id"].dataType.simpleString()
    for block in range(blocks):
        held = items.where(F.expr(f"pmod(xxhash64(name, text), {blocks}) = {block}")).distinct().collect()
        last = block == blocks - 1
        columns = f"items array<string>, n_words long, n_hit long, {_SPANS}" if last else "text string, hits array<int>, items array<string>"
        scan = partial(_scan, items=tuple(sorted(map(tuple, held), key=str)), width=width, last=last)
        out = out.mapInArrow(scan, f"doc_id {kind}, {columns}")
    return out


def is_contaminated() -> str:
    """The condition under which a document counts as contaminated: a twentieth of its words or more are hit."""
    return "n_hit > 0 and 20 * n_hit >= n_words"
