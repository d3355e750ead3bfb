"""Extract the main text of web pages with a recurrent labeller of their blocks.

A page becomes the sequence of its text blocks. Each block is described by its
path of open tags and by its words, both hashed into short vectors, and a
bidirectional LSTM in numpy reads the whole sequence before it decides which
blocks are main text. It is trained on pages composed here from common layouts,
where every block's label is known.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PATH_SIZE, WORD_SIZE, HIDDEN = 48, 16, 16
#: Blocks that are labelled at once: pages are read together until they have so many.
BATCH_BLOCKS = 20_000

# Quoted or plain attributes; a tag that isn't closed before the next one starts is text, so no part is read twice.
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^<>]*+>"
    rf"|<svg\b{_ATTRIBUTES}(?<=/)>"  # closed at once: nothing inside to skip
    rf"|<(script|style|noscript|template|svg|title|textarea|select|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)({_ATTRIBUTES})>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where one of the same kind begins, up to the element that holds them all.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_HOLDS = frozenset("ul ol menu dl table select".split())


class Block(NamedTuple):
    """Text between two block-level tags, the different tags and class names around it, and its share of linked text."""

    text: str
    path: tuple[str, ...]
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space as single spaces."""
    page, out, parts, at, linked = page or "", [], [], 0, 0
    stack: list[tuple[str, tuple[str, ...]]] = []  # open elements, each with all names around its text
    opened: Counter[str] = Counter()

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if opened["a"]:
                linked += len(text)

    def close() -> None:
        nonlocal linked
        raw = "".join(parts)
        if text := " ".join(html.unescape(raw).split()):
            out.append(Block(text, stack[-1][1] if stack else (), linked / len(raw)))
        parts.clear()
        linked = 0

    def pop(start: int) -> None:
        opened.subtract(name for name, _ in stack[start:])
        del stack[start:]

    for tag in _TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in _INLINE:
            close()
        if tag[2]:
            for i in range(len(stack) - 1, -1, -1) if opened[name] else ():
                if stack[i][0] == name:
                    pop(i)
                    break
                if name in _INLINE and stack[i][0] not in _INLINE:
                    break
        elif name not in _VOID:
            around = stack[-1][1] if stack else ()
            if name not in _INLINE:  # a paragraph ends where the next block starts
                while stack and (stack[-1][0] in _INLINE or stack[-1][0] == "p"):
                    pop(len(stack) - 1)
                closes = _CLOSES.get(name, ())
                while any(opened[x] for x in closes):
                    last = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in closes or stack[i][0] in _HOLDS)
                    if stack[last][0] in _HOLDS:
                        break
                    pop(last)
                words = [w for found in _NAMES.findall(tag[4]) for w in _NAME.findall("".join(found).lower())] if tag[4] else []
                around = stack[-1][1] if stack else ()
                if new := [w for w in (name, *words) if w not in around]:
                    around = (*around, *dict.fromkeys(new))
            stack.append((name, around))
            opened[name] += 1
    add(page[at:])
    close()
    return out


@lru_cache(maxsize=100_000)
def _place(word: str, size: int) -> tuple[int, float]:
    code = crc32(word.encode("utf-8", "replace"))
    return code % size, 1.0 if code >> 31 else -1.0


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE)
    for word in set(path):
        i, sign = _place(f"<{word}", PATH_SIZE)
        vector[i] += sign
    return vector


def features(block: Block) -> np.ndarray:
    """Hashed tag path, mean hashed word, length and share of links of a block."""
    words = np.zeros(WORD_SIZE)
    split = block.text.lower().split()
    for word in split:
        i, sign = _place(word, WORD_SIZE)
        words[i] += sign
    rest = (min(np.log1p(len(split)) / 5, 2), block.linked, 1.0)
    return np.concatenate((_path_vector(block.path), words / len(split), rest))


class Labeller:
    """A bidirectional LSTM with one output per block."""

    size = PATH_SIZE + WORD_SIZE + 3

    def __init__(self, seed: int = 3) -> None:
        r = np.random.default_rng(seed)
        self.weights = [r.normal(0, 0.15, (self.size + HIDDEN, 4 * HIDDEN)) for _ in range(2)] + [r.normal(0, 0.15, 2 * HIDDEN + 1)]

    @staticmethod
    def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], HIDDEN))
        out, steps = np.zeros((*x.shape[:2], HIDDEN)), []
        for t in range(len(x)):
            joined = np.concatenate((x[t], h), 1)
            gates = joined @ w
            i, f, o = (1 / (1 + np.exp(-gates[:, k * HIDDEN:(k + 1) * HIDDEN] - (k == 1))) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
            new = f * c + i * g
            tanh = np.tanh(new)
            if keep:  # only training goes back through them
                steps.append((joined, i, f, o, g, c, tanh, m))
            c, h = m * new + (1 - m) * c, m * o * tanh + (1 - m) * h
            out[t] = h
        return out, steps

    @staticmethod
    def _back(d_out: np.ndarray, steps: list, w: np.ndarray) -> np.ndarray:
        d_w, d_h, d_c = np.zeros_like(w), 0.0, 0.0
        for t in range(len(steps) - 1, -1, -1):
            joined, i, f, o, g, c, tanh, m = steps[t]
            d_h = d_h + d_out[t]
            d_new = m * (d_c + d_h * o * (1 - tanh ** 2))
            gates = np.concatenate((d_new * g * i * (1 - i), d_new * c * f * (1 - f), m * d_h * tanh * o * (1 - o), d_new * i * (1 - g ** 2)), 1)
            d_w += joined.T @ gates
            d_h = (1 - m) * d_h + (gates @ w.T)[:, -HIDDEN:]
            d_c = (1 - m) * d_c + d_new * f
        return d_w

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Probability of being main text for ``x``: block by page by feature, padded where ``mask`` is 0."""
        ahead, steps = self._run(x, mask, self.weights[0], keep)
        behind, back_steps = self._run(x[::-1], mask[::-1], self.weights[1], keep)
        both = np.concatenate((ahead, behind[::-1], np.ones((*x.shape[:2], 1))), 2)
        return 1 / (1 + np.exp(-both @ self.weights[2])), both, steps, back_steps

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 60, rate: float = 0.02) -> Labeller:
        """Fit to pages given as features and labels of their blocks, with Adam."""
        first, second, step = [0.0] * 3, [0.0] * 3, 0
        groups = [_padded(pages[i:i + 64]) for i in range(0, len(pages), 64)]
        for _ in range(rounds):
            for x, mask, y in groups:
                p, both, steps, back_steps = self.forward(x, mask, keep=True)
                d = (p - y) * mask / mask.sum()
                d_both = d[..., None] * self.weights[2]
                grads = [
                    self._back(d_both[..., :HIDDEN], steps, self.weights[0]),
                    self._back(d_both[::-1, :, HIDDEN:-1], back_steps, self.weights[1]),
                    np.einsum("tn,tnh->h", d, both),
                ]
                step += 1
                for k, g in enumerate(grads):
                    first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def main_blocks(self, pages: list[list[Block]]) -> list[list[bool]]:
        """For every page, which of its blocks are main text."""
        out: list[list[bool]] = [[] for _ in pages]
        order, at = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i])), 0
        while at < len(order):
            stop = at + 1  # pages of like length are padded to the longest of them
            while stop < len(order) and (stop + 1 - at) * len(pages[order[stop]]) <= BATCH_BLOCKS // 4:
                stop += 1
            some = order[at:stop]
            x, mask, _ = _padded([(np.array([features(b) for b in pages[i]]), np.zeros(len(pages[i]))) for i in some])
            chances = self.forward(x, mask)[0]
            for k, i in enumerate(some):
                out[i] = (chances[:len(pages[i]), k] > 0.5).tolist()
            at = stop
        return out


def _padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    longest = max(len(y) for _, y in pages)
    x, mask, y = np.zeros((longest, len(pages), Labeller.size)), np.zeros((longest, len(pages))), np.zeros((longest, len(pages)))
    for k, (own, labels) in enumerate(pages):
        x[:len(own), k], mask[:len(own), k], y[:len(own), k] = own, 1, labels
    return x, mask, y


def made_up_page(r: random.Random) -> tuple[str, list[str]]:
    """A page of invented words in a common layout, for training, and its main blocks."""
    syllables = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "i", "on", "er", "és", "ün")]
    word = lambda: "".join(r.choices(syllables, k=r.choice((1, 2, 2, 3))))
    words = lambda low, high: " ".join(word() for _ in range(r.randint(low, high))) + r.choice((".", ".", "", "!"))
    links = lambda n: "".join(f"<li><a href='/{word()}'>{words(1, 3)}</a></li>" for _ in range(n))
    box = lambda tag, names, inner: f"<{tag} {r.choice(('class', 'id'))}='{r.choice(names)}'>{inner}</{tag}>"
    text = lambda: r.choice(("{}", "<p>{}</p>", "<span>{}</span>", "<p>{}</p><p>{}</p>")).replace("{}", words(2, 25))
    main: list[str] = []

    def kept(tag: str, low: int, high: int) -> str:
        main.append(words(low, high))
        inner = main[-1] if r.random() < 0.8 else f"<b>{main[-1]}</b>"
        return f"<{tag}>{inner}" + (f"</{tag}>" if r.random() < 0.9 or tag != "p" else "")

    def extra() -> str:
        return r.choice((
            lambda: box("div", ("ad", "ads", "advert", "banner", "sponsored", "promo"), text()),
            lambda: box("div", ("cookie-notice", "notice", "consent", "popup", "newsletter", "alert"), text()),
            lambda: f"<aside>{text()}</aside>",
            lambda: box(r.choice(("div", "aside")), ("sidebar", "related", "widget", "share", "social"), f"<h3>{words(1, 3)}</h3><ul>{links(3)}</ul>"),
            lambda: f"<form>{text()}<label>{words(1, 3)}</label><button>{word()}</button></form>",
        ))()

    def article() -> str:
        body = [kept("h1", 2, 12)] if r.random() < 0.9 else []
        for _ in range(r.choice((1, 2, 4, 8, 20))):
            kind = r.random()
            body.append(
                kept("h2", 1, 6) if kind < 0.08 else "<ul>" + kept("li", 2, 15) + kept("li", 2, 15) + "</ul>" if kind < 0.14
                else "<blockquote>" + kept("p", 4, 30) + "</blockquote>" if kind < 0.18 else extra() if kind < 0.24 else kept("p", 1, 80)
            )
        return "".join(body)

    page = []
    if r.random() < 0.5:
        page.append(f"<header>{r.choice((text(), f'<h1>{words(1, 4)}</h1>'))}</header>")
    if r.random() < 0.9:
        page.append(r.choice((f"<nav><ul>{links(r.randint(2, 8))}</ul></nav>", box("div", ("menu", "nav", "navbar", "breadcrumb"), f"<ul>{links(4)}</ul>"))))
    page += [extra() for _ in range(r.choice((0, 1, 1, 2)))]
    wrap = r.choice(("<article>{}</article>",) * 3 + ("<main>{}</main>", "<main><article>{}</article></main>", "<div class='content'>{}</div>", "<div id='main-content'><article>{}</article></div>", "<div class='post article'>{}</div>"))
    comments = "".join(f"<div class='comment'><p>{words(3, 30)}</p></div>" for _ in range(r.randint(1, 4)))
    comments = r.choice(("<section class='comments'>{}</section>", "<div id='comments'><h2>comments</h2>{}</div>")).replace("{}", comments) if r.random() < 0.4 else ""
    inner = article()
    page.append(wrap.replace("{}", inner + comments) if r.random() < 0.4 else wrap.replace("{}", inner) + comments)
    page += [extra() for _ in range(r.choice((0, 0, 1, 2)))]
    if r.random() < 0.9:
        page.append(r.choice((f"<footer>{text()}</footer>", box("div", ("footer", "copyright"), text()))))
    return f"<html><head><title>{words(1, 5)}</title></head><body>{''.join(page)}</body></html>", main


def _labelled(r: random.Random) -> tuple[np.ndarray, np.ndarray]:
    page, main = made_up_page(r)
    found, labels, left = blocks(page), [], list(main)
    for block in found:
        labels.append(bool(left) and block.text == left[0])
        if labels[-1]:
            left.pop(0)
    return np.array([features(b) for b in found]), np.array(labels, float)


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 640, seed: int = 11) -> Labeller:
    """The labeller, trained on ``pages`` made-up pages; the same for the same arguments."""
    r = random.Random(seed)
    return Labeller().train([_labelled(r) for _ in range(pages)])


def main_texts(pages: list[str | None], labeller: Labeller) -> list[str]:
    found = [blocks(page) for page in pages]
    return ["\n\n".join(b.text for b, main in zip(own, kept) if main) for own, kept in zip(found, labeller.main_blocks(found))]


def extract_main_text(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url``, ``text`` (main blocks in page order, two line
    breaks between them) and ``n_chars`` (its code points). A null, empty or
    purely auxiliary page has an empty text; repeated rows stay repeated.
    """
    labeller = labeller or trained_labeller()
    narrow = pages.select("page_id", "url", "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                texts = main_texts(some.column("html").to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays(
                    [some.column("page_id"), some.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return narrow.mapInArrow(extract, f"page_id {narrow.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
