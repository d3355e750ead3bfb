"""Remove lines that repeat, exactly or but for a few words, anywhere in the corpus.

Lines are compared by their words, A-Z lower-cased. How many words may differ
grows with the line. The earliest line (by ``doc_id``, then position) stays.

Where one word may differ, near copies are found with a deletion-neighbourhood
join: a line and every form of it that lacks one word are hashed, equal hashes
are joined, and the edit distance is verified on the words. Lines that share
neither half with another line are left out of that search, since one edit
always leaves half a line whole.

Where more words may differ, the edits cut a line into segments, one of which
has at least ``SEGMENT`` words. From every run of so many words the same short
run is picked wherever it stands, so near copies have a pick in common. Lines
are grouped if they share one of their rarest picks: so many that the allowed
edits can't have changed them all. A group may still be large, as all lines with
a common passage are in it. So its lines are compared with the earliest one only,
then grouped anew by words that they have and the earliest one lacks: near copies
have one of those in common, unless both have hardly any. Only what is still
together after ``ROUNDS`` such steps is compared pair by pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.hashing import SPACE, hash_words, mix, powers, text_runs
from hourcast.llm.storage import written

#: Lines with fewer words and fewer characters (blanks aside) are left alone, as they repeat in good text too.
#: The characters are those of about as many words: a script without blanks has a whole paragraph as one word.
MIN_WORDS, MIN_CHARS = 5, 25
#: From this many words on, lines that differ in one word are copies; longer ones may differ in more.
MIN_NEAR = 10
#: From twice as many words on, one word in so many may differ.
EDIT_WORDS = 20
#: The edits allowed in a line of ``2 * EDIT_WORDS`` words or more leave at least so many words in a row unchanged.
SEGMENT = 13
#: Words of the short run that is picked from each segment.
PICK = 5
#: How often groups of long lines are split by what sets their lines apart from the earliest one.
ROUNDS = 2
#: Bits (16 MB) that tell tasks which lines to look at again; with more lines than bits they only see more of them.
FILTER_BITS = 1 << 27


class _Sums:
    """Running sums of word hashes, from which any run of words is hashed at once."""

    def __init__(self, hashes: np.ndarray) -> None:
        power, self.inverse = powers(len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * power[:len(hashes)], out=self.sums[1:])

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hash of the words from a to b, wherever they stand."""
        return (self.sums[b] - self.sums[a]) * self.inverse[a]


def _named(value: np.ndarray, length: np.ndarray, kind: int) -> np.ndarray:
    return mix(value + (length * 4 + kind).astype(np.uint64)).view(np.int64)


def _characters(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Characters other than blanks between the given bounds."""
    at, sizes = np.arange((end - begin).sum()), end - begin
    data = data[at + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)]
    counts = np.concatenate(([0], np.cumsum(~SPACE[data] & (data & 0xC0 != 0x80))))  # the bytes that begin a character
    stops = np.cumsum(sizes)
    return counts[stops] - counts[stops - sizes]


def _lines_from(least: int, offsets: np.ndarray, data: np.ndarray):
    """Lines of ``least`` words or more: word sums, first and last word, words, text, place, key and bounds in ``data``."""
    breaks = np.flatnonzero(data == 10) + 1
    bounds = np.sort(np.concatenate((offsets[:-1], breaks, offsets[-1:])))
    words = hash_words(bounds, data)
    first = np.searchsorted(breaks, offsets, "right") + np.arange(len(offsets))
    first[-1] = len(words.first) - 1
    kept = np.flatnonzero(np.diff(words.first) >= least)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    start, stop, sums = words.first[kept], words.first[kept + 1], _Sums(words.hashes)
    return sums, start, stop, stop - start, text, kept - first[text], _named(sums.run(start, stop), stop - start, 0), bounds[kept], bounds[kept + 1]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every line with a word, with its hash, those of its halves, and how many lines of its text are long."""
    for batch in batches:
        for row, offsets, data in text_runs(batch.column("text")):
            sums, start, stop, n, text, place, key, begin, end = _lines_from(1, offsets, data)
            short = n < MIN_WORDS
            short[short] = _characters(data, begin[short], end[short]) < MIN_CHARS
            n_long = np.bincount(text[~short], minlength=len(offsets))[text]
            half, even = n // 2, n % 2 == 0
            # the halves of a line, and those that a line of one word less would have
            halves = (
                _named(sums.run(start, start + half), half, 1),
                _named(sums.run(stop - (n - half), stop), n - half, 2),
                np.where(even, _named(sums.run(start, start + half - even), half - even, 1), _named(sums.run(stop - half, stop), half, 2)),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row + text)), batch.column("text_key").take(pa.array(row + text)),
                 pa.array(place.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(n_long.astype(np.int32)), pa.array(short), pa.array(key), *map(pa.array, halves)],
                ["doc_id", "text_key", "line_no", "n_words", "n_long", "short", "line_key", "half_1", "half_2", "half_3"],
            )


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which the bit of every ``line_key`` is set. Its size doesn't grow with the data."""
    bit = F.pmod("line_key", F.lit(FILTER_BITS)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for at, bits in rows.collect():
        out[(at - 1) * len(bits):at * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _marked_lines(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(line_key, line)`` of the lines whose bit is set, each once in a task."""
    seen: set[int] = set()
    for batch in batches:
        keys, lines = [], []
        for _, offsets, data in text_runs(batch.column("text")):
            *_, key, start, stop = _lines_from(MIN_NEAR - 1, offsets, data)
            bit = key % FILTER_BITS
            for i in np.flatnonzero(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).tolist():
                if (own := int(key[i])) not in seen:
                    seen.add(own)
                    keys.append(own)
                    lines.append(data[start[i]:stop[i]].tobytes().decode().rstrip("\n"))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lines, pa.string())], ["line_key", "line"])


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The deletion neighbourhood of every line: itself, itself without each word, and the latter with the word's place."""
    for batch in batches:
        key = batch.column("line_key").to_numpy()
        for row, offsets, data in text_runs(batch.column("line")):
            words = hash_words(offsets, data)
            sums, n, start, stop = _Sums(words.hashes), np.diff(words.first), words.first[:-1], words.first[1:]
            line = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(line))
            # what follows the missing word moves up by one
            without = (sums.sums[at] - sums.sums[start[line]] + (sums.sums[stop[line]] - sums.sums[at + 1]) * sums.inverse[1]) * sums.inverse[start[line]]
            place = mix((at - start[line] + 1).astype(np.uint64))
            forms = (_named(sums.run(start, stop), n, 0), _named(without, n[line] - 1, 0), _named(without + place, n[line], 3))
            kinds = np.repeat(np.arange(3, dtype=np.int8), [len(f) for f in forms])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(forms)), pa.array(kinds), pa.array(key[row + np.concatenate((np.arange(len(n)), line, line))])],
                ["form", "kind", "line_key"],
            )


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs_counted(line: np.ndarray, picked: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours with the same line and pick as one, with their summed ``n``."""
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (picked[1:] != picked[:-1])
    first = np.flatnonzero(new)
    return line[first], picked[first], np.add.reduceat(n, first, dtype=np.int32)


def _picks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(pick, line_key, n_segments)``: what is picked from the segments of long lines, and from how many. Each line once in a task."""
    seen: set[int] = set()
    for batch in batches:
        for _, offsets, data in text_runs(batch.column("text")):
            sums, start, _, n, _, _, key, _, _ = _lines_from(2 * EDIT_WORDS - 2, offsets, data)
            fresh = np.zeros(len(key), bool)
            for i, own in enumerate(key.tolist()):
                if own not in seen:
                    seen.add(own)
                    fresh[i] = True
            if not fresh.any():
                continue
            start, key, counts = start[fresh], key[fresh], n[fresh] - SEGMENT + 1
            at = np.arange(len(sums.sums) - PICK)
            runs = mix(sums.run(at, at + PICK))
            least = _least(runs, SEGMENT - PICK + 1)
            line = np.repeat(np.arange(len(key)), counts)
            picked = least[np.arange(len(line)) + np.repeat(start - np.cumsum(counts) + counts, counts)]
            # neighbouring segments mostly have the same pick: what is left to sort is a fraction
            line, picked, n_segments = _runs_counted(line, picked, np.ones(len(line), np.int32))
            order = np.lexsort((picked, line))
            line, picked, n_segments = _runs_counted(line[order], picked[order], n_segments[order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(picked.view(np.int64)), pa.array(key[line]), pa.array(n_segments)],
                ["pick", "line_key", "n_segments"],
            )


def few_edits_apart(one: str, other: str) -> bool:
    """Whether one line turns into the other by adding, removing or replacing at most one word in ``EDIT_WORDS`` of the longer."""
    a, b = (line.encode().lower().split() for line in (one, other))
    reach: dict[int, int] = {}  # by how far b is ahead of a: the most words of a that the edits so far can match
    for edits in range(max(len(a), len(b)) // EDIT_WORDS + 1):
        further = {}
        for ahead in range(-min(edits, len(a)), min(edits, len(b)) + 1):
            at = max(reach.get(ahead, -2) + 1, reach.get(ahead - 1, -2), reach.get(ahead + 1, -2) + 1) if edits else 0
            at = min(at, len(a), len(b) - ahead)
            while at < len(a) and at + ahead < len(b) and a[at] == b[at + ahead]:
                at += 1
            further[ahead] = at
        if further.get(len(b) - len(a)) == len(a):
            return True
        reach = further
    return False


def one_edit_apart(one: str, other: str) -> bool:
    """Whether at most one word must be added, removed or replaced to turn one line into the other."""
    a, b = (line.encode().lower().split() for line in (one, other))
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _check(batches: Iterator[pa.RecordBatch], alike: Callable[[str, str], bool]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = zip(batch.column("line").to_pylist(), batch.column("earlier").to_pylist())
        yield batch.select(["line_key"]).filter(pa.array([alike(*x) for x in lines], pa.bool_()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each line is few edits away from the earlier one, and the marks by which it is grouped anew.

    Of its words that the earlier line lacks (or has less often), the longest are
    its marks: one more than there may be edits, so that near copies share one.
    A line with fewer such words has an empty mark too.
    """
    last, theirs = None, Counter()
    for batch in batches:
        alike, marks = [], []
        for line, earlier in zip(batch.column("line").to_pylist(), batch.column("earlier").to_pylist()):
            if earlier != last:
                last, theirs = earlier, Counter(earlier.encode().lower().split())
            words = line.encode().lower().split()
            edits = len(words) // (EDIT_WORDS - 1)  # it may be the shorter one of a pair
            own = [(-len(word), word, k) for word, n in (Counter(words) - theirs).items() for k in range(theirs[word], theirs[word] + n)]
            marks.append([b"%b %d" % (word, k) for _, word, k in sorted(own)[:edits + 1]] + [b""] * (len(own) <= edits))
            alike.append(len(own) <= edits and few_edits_apart(line, earlier))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("line_key", "earlier_key", "first", "n_words")), pa.array(alike, pa.bool_()), pa.array(marks, pa.list_(pa.binary()))],
            ["line_key", "earlier_key", "first", "n_words", "alike", "marks"],
        )


def _verified(pairs: DataFrame, lines: DataFrame, alike: Callable[[str, str], bool]) -> DataFrame:
    """``line_key`` of the pairs ``(line_key, earlier_key)`` whose lines are alike."""
    earlier = lines.select(F.col("line_key").alias("earlier_key"), F.col("line").alias("earlier"))
    both = pairs.join(lines, "line_key").join(earlier, "earlier_key")
    return both.select("line_key", "line", "earlier").mapInArrow(partial(_check, alike=alike), "line_key long")


def _rare_picks(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rarest picks of every long line, as far as other lines have them among their rarest, with the line's first place and length."""
    of_pick, of_line = Window.partitionBy("pick"), Window.partitionBy("line_key")
    shared = written(
        docs.select("text").mapInArrow(_picks, "pick long, line_key long, n_segments int")
        .withColumns({"least": F.min("line_key").over(of_pick), "greatest": F.max("line_key").over(of_pick)})
        .where("least <> greatest").select("pick", "line_key", "n_segments").distinct(),
        "shared_picks",
    )
    rare = (
        shared.withColumn("holders", F.count("*").over(of_pick))
        .join(firsts.where(f"n_words >= {2 * EDIT_WORDS - 2}").select("line_key", "first", "n_words"), "line_key")
        # segments whose pick is this one or a more common one; those of the others, unshared ones included, come before
        .withColumn("left", F.sum("n_segments").over(of_line.orderBy(F.desc("holders"), F.desc("pick"))))
        # an edit changes at most SEGMENT segments; a line may be the shorter one of a pair
        .where(f"n_words - {SEGMENT - 1} - left <= {SEGMENT} * floor(n_words / {EDIT_WORDS - 1})")
    )
    return written(rare.withColumn("n", F.count("*").over(of_pick)).where("n > 1").select("pick", "line_key", "first", "n_words"), "rare_picks")


def _long_copies(picks: DataFrame, lines: DataFrame) -> DataFrame:
    """``line_key`` of long lines with an earlier line few edits away."""
    groups, found = picks.withColumnRenamed("pick", "group"), None
    place = picks.schema["first"].dataType.simpleString()
    earlier = lines.select(F.col("line_key").alias("earlier_key"), F.col("line").alias("earlier"))
    for _ in range(ROUNDS):
        earliest = groups.groupBy("group").agg(F.min(F.struct("first", "line_key")).alias("match"))
        nearest = groups.join(earliest, "group").where("match.first < first").select("line_key", F.col("match.line_key").alias("earlier_key"), "first", "n_words")
        compared = written(
            nearest.dropDuplicates(["line_key", "earlier_key"]).join(lines, "line_key").join(earlier, "earlier_key")
            .select("line_key", "earlier_key", "first", "n_words", "line", "earlier")
            .mapInArrow(_compare, f"line_key long, earlier_key long, first {place}, n_words int, alike boolean, marks array<binary>"),
            "compared_lines",
        )
        alike = compared.where("alike").select("line_key")
        found = (alike if found is None else found.union(alike)).distinct()
        of_group = Window.partitionBy("group")
        groups = written(
            compared.join(found.withColumn("known", F.lit(True)), "line_key", "left")
            .select(F.explode("marks").alias("mark"), "line_key", "earlier_key", "first", "n_words", "known")
            .select(F.xxhash64("earlier_key", "mark").alias("group"), "line_key", "first", "n_words", "known")
            # groups of one line, or of known copies only, have nothing more to tell
            .withColumns({"n": F.count("*").over(of_group), "n_known": F.count("known").over(of_group)})
            .where("n > 1 and n_known < n").select("group", "line_key", "first", "n_words"),
            "line_groups",
        )
    one, other = groups.join(found, "line_key", "left_anti").alias("one"), groups.alias("other")
    pairs = one.join(other, F.expr(
        "one.group = other.group and other.first < one.first "
        f"and abs(one.n_words - other.n_words) <= floor(greatest(one.n_words, other.n_words) / {EDIT_WORDS})"
    ))
    pairs = pairs.select(F.col("one.line_key").alias("line_key"), F.col("other.line_key").alias("earlier_key")).distinct()
    return found.union(_verified(pairs, lines, few_edits_apart)).distinct()


def _near_copies(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``line_key`` of lines with an earlier near copy. ``firsts``: each distinct line's first place and halves."""
    picks = _rare_picks(docs, firsts)
    one_edit = firsts.where(f"n_words between {MIN_NEAR - 1} and {2 * EDIT_WORDS - 1}")
    of_half = Window.partitionBy("half")
    shared = (
        one_edit.select("line_key", F.explode(F.array("half_1", "half_2", "half_3")).alias("half"))
        .withColumns({"least": F.min("line_key").over(of_half), "greatest": F.max("line_key").over(of_half)})
        .where("least <> greatest").select("line_key").distinct()
    )
    shared = written(shared, "shared_halves")
    wanted = shared.union(picks.select("line_key")).distinct()
    marked = docs.select("text").mapInArrow(partial(_marked_lines, bitmap=_bitmap(wanted)), "line_key long, line string")
    lines = written(marked.join(wanted, "line_key", "left_semi").dropDuplicates(["line_key"]), "lines")
    of_form = Window.partitionBy("form")
    forms = (
        lines.join(shared, "line_key", "left_semi").mapInArrow(_forms, "form long, kind byte, line_key long")
        .withColumns({"least": F.min("line_key").over(of_form), "greatest": F.max("line_key").over(of_form)})
        .where("least <> greatest").drop("least", "greatest")
        .join(one_edit.select("line_key", "first", "n_words"), "line_key")
        .where(f"kind <> 2 or n_words >= {MIN_NEAR}")
    )
    place = F.struct("first", "line_key")
    earliest = forms.groupBy("form").agg(*(F.min(F.when(F.col("kind") == k, place)).alias(f"kind_{k}") for k in range(3)), F.count("*").alias("n"))
    # a whole line meets lines that have a word more, and the other way round; a replaced word leaves the rest equal
    matches = (
        forms.join(earliest.where("n > 1"), "form")
        .withColumn("match", F.expr("case kind when 0 then kind_1 when 1 then kind_0 else kind_2 end"))
        .where("match.first < first").groupBy("line_key").agg(F.min("match").alias("match"))
        .select("line_key", F.col("match.line_key").alias("earlier_key"))
    )
    return _verified(matches, lines, one_edit_apart).union(_long_copies(picks, lines)).distinct()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64)
        for i, (removed, nothing_new) in enumerate(zip(batch.column("removed").to_pylist(), batch.column("nothing_new").to_pylist())):
            if removed:
                gone = set(removed)
                left = [line for k, line in enumerate(texts[i].split("\n")) if k not in gone]
                counts[i] = len(gone)
                texts[i] = "" if nothing_new else "\n".join(left)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts)], ["row", "text", "n_removed"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with repeated lines cut from ``text``, and how many were: ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``. Of equal lines, and of lines of
    ``MIN_NEAR`` words or more that are one word apart, or one word in each full
    ``EDIT_WORDS`` of the longer line, only the earliest stays;
    lines of fewer than ``MIN_WORDS`` words and ``MIN_CHARS`` characters stay. But
    where lines were cut and only such short ones are left, each of them known
    from an earlier document, the text becomes empty. Null and empty texts stay as they are.
    Rows repeated as a whole count as one document. A column of ``docs`` named
    ``n_removed`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "n_removed")]
    rows = docs.select(F.struct(*others).alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    texts = rows.select("doc_id", "text", "text_key")
    kind = texts.schema["doc_id"].dataType.simpleString()
    lines = written(texts.mapInArrow(
        _lines, f"doc_id {kind}, text_key long, line_no int, n_words int, n_long int, short boolean, line_key long, half_1 long, half_2 long, half_3 long"
    ), "line_keys")
    halves = ("n_words", "half_1", "half_2", "half_3")
    firsts = written(
        lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "line_no", "text_key")).alias("first"), *(F.min(h).alias(h) for h in halves)),
        "first_lines",
    )
    near = _near_copies(texts, firsts).withColumn("near", F.lit(True))
    verdicts = firsts.select("line_key", "first").join(near, "line_key", "left")
    removed = (
        lines.join(verdicts, "line_key")
        # long lines that repeat, and short ones that no earlier document has
        .where("if(short, first.doc_id <=> doc_id and first.text_key = text_key, near or not (first <=> struct(doc_id, line_no, text_key)))")
        .groupBy("doc_id", "text_key").agg(
            F.collect_set(F.when(~F.col("short"), F.col("line_no"))).alias("removed"), F.max("n_long").alias("n_long"), F.max("short").alias("new_short")
        )
        .where("size(removed) > 0").select("doc_id", "text_key", "removed", F.expr("size(removed) = n_long and not new_short").alias("nothing_new"))
    )
    one, other = rows.alias("one"), removed.alias("other")
    joined = one.join(other, F.expr("one.doc_id <=> other.doc_id and one.text_key = other.text_key"), "left").select("row", "text", "removed", "nothing_new")
    cut = joined.mapInArrow(_cut, f"row {joined.schema['row'].dataType.simpleString()}, text string, n_removed long")
    kept = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "n_removed"]
    return cut.select(*kept, "n_removed")
