"""Corpus operators against brute force and held-out cases. All texts, pages and urls are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time

from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql import functions as F
from hourcast.llm.decontamination import find_benchmark_text
from hourcast.llm.html_text import blocks, extract_main_text, made_up_page, main_texts, trained_labeller
from hourcast.llm.language_id import identify_languages
from hourcast.llm.packing import pack_pieces
from hourcast.llm.quality_rules import judge_documents
from hourcast.llm.sharding import choose_shard, even_tree, grown, shard_documents
from hourcast.llm.storage import written
from hourcast.llm.url_filter import example_urls, held_out_errors, judge_urls, train

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_windows_equal_brute_force(spark):
    r = random.Random(1)
    draw = lambda n: [r.choice(["red", "Blue", "été", "9", "go"]) for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate((3, 13, 14, 40, 0, 5))] + [(7, None), (3, "go go go go red"), (None, "blue 9 blue 9 blue")]
    docs = [(i, ", ".join(draw(r.randint(0, 60)) + (items[r.randrange(4)][1] or "").split() + draw(5))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, docs[0][1]), (0, docs[0][1])]
    got = find_benchmark_text(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, items int"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = [(i, w[k:k + 13]) for i, t in items if (w := words_of(t)) for k in range(max(1, len(w) - 12))]
    want = []
    for doc, text in docs:
        own, hit, names = words_of(text), set(), set()
        for i, w in windows:
            for k in range(len(own) - len(w) + 1):
                if own[k:k + len(w)] == w:
                    hit.update(range(k, k + len(w)))
                    names |= {str(i)} - {"None"}
        want.append((doc, len(own), len(hit), sorted(names)))
    assert sorted((x.doc_id, x.n_words, x.n_hit, x["items"]) for x in got) == sorted(want)
    texts = dict(docs)
    assert all(sum(len(words_of(texts[x.doc_id][s.start:s.end])) for s in x.spans) == x.n_hit for x in got)


def test_quality_measures_equal_brute_force(spark):
    r = random.Random(2)
    docs = [(i, f"host{i % 3}", "".join(r.choices(["a ", "bé ", "c\n", "# ", "<|> ", "\n", "dd\t"], k=r.randint(0, 150)))) for i in range(80)]
    docs += [(90, None, None), (91, "host1", ""), (92, None, "word " * 60), (93, "new", " ".join(f"word{i}" for i in range(60)))]
    got = {x.doc_id: x for x in judge_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, source string, text string, n_words int")).collect()}
    assert len(got) == len(docs)
    for doc, _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        x = got[doc]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        assert x.base_failed == (len(words) < 50 or 100 * len(twice) > 50 * len(words)) and not (x.base_failed and x.kept)
    assert got[93].kept


def test_held_out_languages_are_recognised(spark):
    r = random.Random(3)
    words = {"en": "the of and house water with from this".split(), "de": "der und nicht straße haus wasser mit über".split(), "fr": "le et maison été avec dans être une".split()}
    docs = [(3 * i + k, lang, " ".join(r.choices(words[lang], k=20))) for i in range(90) for k, lang in enumerate(words)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = spark.createDataFrame(docs + [(999, None, None), (998, "en", "12 34 !"), (997, None, "the " * 5000 + "x" * 5000)], "doc_id long, lang string, text string")
    got = identify_languages(table.where("doc_id >= 135"), table.where("doc_id < 135"), path).join(table.select("doc_id", "text", "lang"), "doc_id")
    rows = got.where("doc_id < 900").collect()
    assert sum(x.lang_pred == x.lang for x in rows) / len(rows) > 0.95
    other = {x.doc_id: x.lang_pred for x in got.where("doc_id > 900").collect()}
    assert other == {999: "und", 998: "und", 997: "en"}
    assert {x.lang_pred for x in identify_languages(table, table.limit(0), path).collect()} == {"und"}


def test_languages_with_many_copies_are_learned(spark):
    german, french = "der hund und die katze sind nicht im haus", "le chien et le chat sont dans la maison"
    table = spark.createDataFrame([(i, "de", german) for i in range(20_000)] + [(20_000, "fr", french)], "doc_id long, lang string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = identify_languages(table.where("doc_id >= 19999"), table, path).collect()
    assert {x.doc_id: x.lang_pred for x in got} == {19_999: "de", 20_000: "fr"}


def test_texts_are_read_by_many_tasks_and_packed_by_one(spark):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    pieces = spark.range(100).repartition(4).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(10).cast("long").alias("length"), task("id").alias("task"))
    rows = pack_pieces(pieces, 100, capacity=100).collect()
    assert len({x.task for x in rows}) == 4 and len({x.sequence_id for x in rows}) == 10


def test_main_text_of_held_out_pages(spark):
    r = random.Random(77)
    pages = [made_up_page(r) for _ in range(200)]
    got = main_texts([p for p, _ in pages], trained_labeller())
    assert sum(text == "\n\n".join(main) for text, (_, main) in zip(got, pages)) >= 190
    page = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><script>var t='</p>'</script><p>One\n <b>two</b>&nbsp;three<p>Four</article><footer>&copy; me</footer>"
    rows = extract_main_text(spark.createDataFrame([(1, "u", page, 5), (2, None, None, 5), (3, "v", "", 5)], "page_id long, url string, html string, text int")).collect()
    assert [(x.text, x.n_chars) for x in rows] == [("A & B\n\nOne two three\n\nFour", 25 + 1), ("", 0), ("", 0)]


def test_text_after_a_self_closed_drawing_stays():
    page = "<p>One<svg class='a>b' width=5 />two</p><svg/><p>Three<svg><path d='x'/><text>no</text></svg></p><svg a='/'>no</svg><p>Four"
    assert [b.text for b in blocks(page)] == ["Onetwo", "Three", "Four"]


def test_malformed_pages_take_time_in_proportion():
    for part in ("<li>item", "<div x=", "<div>deep", "<td>cell</x>", "<a '", "<!", "<svg "):
        page = part * (1_000_000 // len(part))
        start = time.perf_counter()
        blocks(page)
        assert time.perf_counter() - start < 20, part


def test_items_end_where_the_next_begins():
    page = "<ul class=menu><li class=one>A<ul><li>B<li>C</ul><li>D</ul><table><tr class=top><td>E<td>F<tr><td>G</table><p>H"
    assert [(b.text, "one" in b.path, "top" in b.path) for b in blocks(page)] == [
        ("A", True, False), ("B", True, False), ("C", True, False), ("D", False, False),
        ("E", False, True), ("F", False, True), ("G", False, False), ("H", False, False)]


def test_urls_by_rule_and_by_likeness(spark):
    urls = ["https://News.Example.org/es/1?x#y", "http://example.org/en/17", "http://a.org/", "http://xorg/", "ftp://shop.com/de/", "https://www.best-casino.example.net/en/3",
            "https://city-museum.example.net/en/3", "https://a.org", None, "no scheme", "http://a.com/fr/x?u=http://b/"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), train(example_urls(spark))).orderBy("page_id").collect()
    assert [x.rule for x in got] == ["example.org/es/", "example.org/en/1", "org/", None, "com/de/", None, None, None, None, None, "com/fr/"]
    assert [x.verdict for x in got[:3]] + [got[4].verdict, got[5].verdict, got[6].verdict] == ["block", "block", "allow", "block", "block", "allow"]
    assert (got[0].host, got[0].path, got[8].host, got[9].path) == ("news.example.org", "/es/1", "", "")


def test_urls_are_judged_after_metrics_were_observed(spark):
    seen = Observation("rows")
    assert spark.range(5).observe(seen, F.count("*").alias("n")).count() == 5 and seen.get["n"] == 5
    pages = spark.createDataFrame([(1, "https://www.best-casino.example.net/"), (1, None)], "page_id long, url string")
    assert sorted(x.verdict for x in judge_urls(pages, train(example_urls(spark))).collect()) == ["allow", "block"]
    assert judge_urls(pages.limit(0), train(example_urls(spark))).count() == 0


def test_few_held_out_urls_are_judged_wrongly(spark):
    wrong = held_out_errors(example_urls(spark))
    assert wrong[0.0] < 0.06 and wrong[1.0] < 0.4


def test_shards_are_numbered_and_grow_into_the_new_one(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 7), 1) for i in range(5000)] + [(None, None, 1), (3, "again", 1)], "doc_id long, text string, shard int")
    rows, more = shard_documents(docs, 10).collect(), {x.doc_id: x.shard for x in shard_documents(docs, tree=grown(even_tree(10))).collect()}
    slots = {}
    for x in rows:
        slots.setdefault(x.shard, []).append(x.slot)
        assert x.grown_shard in (x.shard, 10) and more[x.doc_id] == x.grown_shard
    assert len(rows) == 5002 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert min(map(len, slots.values())) > 350


def test_keys_stay_in_a_subtree_whose_weight_is_the_same(spark):
    before = [[{0: 1.0, 1: 1.0}, {2: 2.0}], [{3: 1.0}, {4: 3.0}]]
    after = [[{0: 0.5, 1: 1.5}, {2: 2.0}], [{3: 3.0}, {4: 1.0}]]  # moved within a rack, and within a region
    keys = spark.range(20_000).select(choose_shard(F.col("id"), before).alias("old"), choose_shard(F.col("id"), after).alias("new"))
    moves = {(r.old, r.new): r["count"] for r in keys.groupBy("old", "new").count().collect()}
    assert {m for m in moves if m[0] != m[1]} == {(0, 1), (4, 3)}
    sizes = [sum(n for (old, _), n in moves.items() if old == s) for s in range(5)]
    assert all(abs(n - 20_000 * w / 8) < 400 for n, w in zip(sizes, (1, 1, 2, 1, 3)))


def test_a_host_that_fails_often_is_held_to_the_stricter_rule(spark):
    r = random.Random(8)
    text = lambda n_symbols: " ".join([*("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(100 - n_symbols)), *"#" * n_symbols])
    # made up: both hosts have documents with some symbols, but most of one host's are full of them
    rows = [(i, host, text(15 if i % 10 == 0 else most)) for host, most in (("good", 0), ("bad", 60), ("other", 0), ("more", 0)) for i in range(200)]
    kept = judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).where("n_symbols = 15").groupBy("source").agg(F.avg(F.col("kept").cast("int")))
    assert dict(kept.collect()) == {"good": 1.0, "bad": 0.0, "other": 1.0, "more": 1.0}
