"""Line removal against a comparison of all lines, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from hourcast.llm import line_dedup
from hourcast.llm.line_dedup import EDIT_WORDS, MIN_CHARS, MIN_NEAR, MIN_WORDS, few_edits_apart, one_edit_apart, remove_repeated_lines


def distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def short(words: list[str]) -> bool:
    return len(words) < MIN_WORDS and sum(map(len, words)) < MIN_CHARS


def by_comparison(rows: list[tuple[int, str | None]]) -> dict[int, str | None]:
    seen: list[tuple[tuple[int, int], list[str]]] = []
    places = sorted((d, k, line) for d, text in rows for k, line in enumerate((text or "").split("\n")))
    gone = set()
    for d, k, line in places:
        words = line.lower().split()
        if short(words):
            continue
        if any(w == words or max(len(w), len(words)) >= MIN_NEAR and min(len(w), len(words)) >= MIN_NEAR - 1 and distance(w, words) <= max(1, max(len(w), len(words)) // EDIT_WORDS) for _, w in seen):
            gone.add((d, k))
        seen.append(((d, k), words))
    out, known = {}, {}
    for d, _, line in places:
        known.setdefault(" ".join(line.lower().split()), d)
    for d, text in rows:
        left = [line for k, line in enumerate((text or "").split("\n")) if (d, k) not in gone]
        changed = any(x == d for x, _ in gone)
        new = any(not short(x.split()) or x.split() and known[" ".join(x.lower().split())] == d for x in left)
        out[d] = text if not changed else "\n".join(left) if new else ""
    return out


def test_result_equals_comparison_of_all_lines(spark):
    r = random.Random(4)
    word = lambda: r.choice(["alpha", "beta", "gamma", "Delta", "épsilon", "zeta", "eta,", "theta."])
    pool = [[word() for _ in range(r.choice([1, 4, 5, 9, 10, 11, 14, 30]))] for _ in range(40)]
    rows = []
    for d in range(60):
        lines = []
        for _ in range(r.randint(1, 6)):
            line = list(r.choice(pool))
            edit, at = r.random(), r.randrange(len(line))
            if edit < 0.2:
                line[at] = word()
            elif edit < 0.3:
                del line[at]
            elif edit < 0.4:
                line.insert(at, word())
            lines.append(" ".join(line))
        rows.append((d, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, " \n" + rows[0][1] + "\n")]
    docs = spark.createDataFrame([(d, t, "x", 7) for d, t in rows], "doc_id long, text string, line_no string, n_removed int")
    got = remove_repeated_lines(docs.repartition(4))
    assert got.columns == ["doc_id", "text", "line_no", "n_removed"]
    assert {x.doc_id: x.text for x in got.collect()} == by_comparison(rows)


def test_long_lines_may_differ_in_more_words(spark):
    r = random.Random(5)
    word = lambda: f"w{r.randrange(300)}"
    passage = [word() for _ in range(30)]
    pool = [[word() for _ in range(n)] for n in (38, 39, 40, 41, 59, 60, 61, 80, 106, 140)]
    pool += [passage + [word() for _ in range(n)] for n in (12, 30, 70)]
    rows = []
    for d in range(110):
        line = list(r.choice(pool))
        for _ in range(r.randrange(len(line) // EDIT_WORDS + 2)):
            at, edit = r.randrange(len(line)), r.random()
            line[at:at + (edit < 0.7)] = [word()] if edit > 0.3 else []
        rows.append((d, " ".join(line) + f"\nthe text number {d} ends here"))
    want = by_comparison(rows)
    assert {x.doc_id: x.text for x in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == want
    assert 20 < sum(want[d] == text for d, text in rows) < 90


def test_lines_around_a_common_passage_are_not_compared_pair_by_pair(spark, monkeypatch):
    r = random.Random(7)
    words = lambda n: [f"w{r.randrange(10_000)}" for _ in range(n)]
    passage = words(60)
    lines = [words(10) + passage for _ in range(120)]
    lines.append(lines[60][:4] + ["changed"] + lines[60][5:])  # made up: a near copy of a line that isn't the first
    verified, pairs = line_dedup._verified, []
    monkeypatch.setattr(line_dedup, "_verified", lambda found, *rest: pairs.append(found.count()) or verified(found, *rest))
    rows = [(d, " ".join(line)) for d, line in enumerate(lines)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.text for x in got} == dict(rows) | {120: ""}
    assert sum(pairs) < 2 * len(lines)


def test_few_edits_equal_the_edit_distance():
    r = random.Random(6)
    for _ in range(300):
        a = [r.choice("abc") for _ in range(r.randint(0, 70))]
        b = list(a)
        for _ in range(r.randint(0, 5)):
            at = r.randint(0, len(b))
            b[at:at + r.randint(0, 1)] = r.choices("abc", k=r.randint(0, 1))
        assert few_edits_apart(" ".join(a), " ".join(b)) == (distance(a, b) <= max(len(a), len(b)) // EDIT_WORDS)


def test_new_short_lines_outlive_a_repeated_one(spark):
    notice = "this notice stands below every list"
    rows = [(1, f"apples\n{notice}"), (2, f"pears\n\napples\n{notice}"), (3, f"Pears\n{notice}\napples"), (4, "apples\npears")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.text for x in got} == {1: rows[0][1], 2: "pears\n\napples", 3: "", 4: "apples\npears"}


def test_repeated_paragraphs_without_blanks_go(spark):
    paragraph = "今日は朝から雨が降り、午後には風も強くなる見込みです。"
    rows = [(1, paragraph), (2, f"{paragraph}\n明日は晴れます。"), (3, "明日は晴れます。"), (4, "é" * 24 + " \nx"), (5, "é" * 24)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.text for x in got} == dict(rows) | {2: "明日は晴れます。"}


def test_repeated_rows_and_missing_ids(spark):
    line = "one two three four five six"
    rows = [(1, line), (1, line), (None, "another line of more than five words"), (1, "quite another text under the same id")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.text for x in got)) == sorted(t for _, t in rows)
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edit_distance_of_one():
    assert one_edit_apart("a b c", "A b c") and one_edit_apart("a b c", "a x c") and one_edit_apart("a b c", "a c")
    assert one_edit_apart("b c", "a b c") and not one_edit_apart("a b c", "c b a") and not one_edit_apart("a b", "a b c d")


def test_picks_are_gathered_before_they_are_sorted(monkeypatch):
    lines = [" ".join(f"w{i * i % 997}" for i in range(at, at + 400)) for at in (0, 150, 5000)]
    n_sorted, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: n_sorted.append(len(keys[0])) or lexsort(keys))
    found = pa.Table.from_batches(line_dedup._picks(iter([pa.RecordBatch.from_pydict({"text": ["\n".join(lines)]})]))).to_pylist()
    segments = Counter()
    for row in found:
        segments[row["line_key"]] += row["n_segments"]
    assert [*segments.values()] == [400 - line_dedup.SEGMENT + 1] * 3
    assert len({(row["line_key"], row["pick"]) for row in found}) == len(found)
    assert sum(n_sorted) < sum(segments.values()) / 2


def test_least_of_values_in_a_row():
    values = np.random.default_rng(3).integers(0, 1000, 200)
    for width in (1, 2, 7, 9, 16):
        assert line_dedup._least(values, width).tolist() == [values[i:i + width].min() for i in range(201 - width)]
