"""Main text of web pages from a recurrent block labeller.

A page is a sequence of leaf blocks, each with the names on its tag path (tags,
classes, ids and roles) and its words. A bidirectional LSTM reads hashed vectors
of both and decides for every block, knowing the whole page, whether it belongs
to the article.

Training pages come from the corpus: where pages use the structural elements
of HTML, those tell the answer. Copies with other markup are added, in which
containers go by other common names and blocks such as reader comments, notices
and sidebars are mixed in, so that the network reads names and context and not
one site's template.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.text import texts_of

PATH_SIZE, WORD_SIZE, SHAPE_SIZE, HIDDEN = 96, 24, 5, 16
INPUT = PATH_SIZE + WORD_SIZE + SHAPE_SIZE

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|select|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_UNFINISHED = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Common names of page parts, by the structural element that they stand for.
PARTS = {
    "article": "article main content post entry story body-text article-body post-content entry-content main-content",
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs topnav toc pagination",
    "header": "header masthead banner site-header page-header topbar",
    "footer": "footer site-footer page-footer bottom copyright legal",
    "aside": "aside sidebar related widget rail recommended popular trending",
    "ad": "ad ads advert advertisement sponsor sponsored promo ad-slot",
    "notice": "notice cookie cookies consent gdpr alert newsletter subscribe modal popup",
    "comments": "comments comment comment-list replies discussion respond reader-comments",
    "form": "form search login signup contact-form",
}
_PART_OF = {name: part for part, names in PARTS.items() for name in names.split()}


@dataclass(frozen=True)
class Block:
    path: tuple[str, ...]
    text: str
    linked: float


def read_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, character references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[tuple[str, bool]] = []
    path: tuple[str, ...] = ()
    links = 0

    def close() -> None:
        text = " ".join(entities.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(p) for p, inside in parts if inside) / max(1, sum(len(p) for p, _ in parts))
            blocks.append(Block(path, text, linked))
        parts.clear()

    def names() -> tuple[str, ...]:
        return tuple(n for _, own in stack for n in own)

    at = 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            parts.append((page[at : match.start()], links > 0))
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = max(0, links + (-1 if match[2] else 1))
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                parts.append((" ", False))
            continue
        close()
        if match[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not match[4].rstrip().endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] in (tag, "p"):
                stack.pop()
            own = (tag, *(w for m in _NAMES.findall(match[4]) for w in "".join(m).lower().split()))
            stack.append((tag, own))
        path, links = names(), links if tag == "a" else 0
    parts.append((_UNFINISHED.sub("", page[at:]), links > 0))
    close()
    return blocks


@lru_cache(10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    x = np.zeros(INPUT, np.float32)
    pieces = {p for name in path for p in (name, *re.split(r"[-_]+", name))}
    x[[zlib.crc32(p.encode()) % PATH_SIZE for p in pieces - {"html", "body"}]] = 1
    return x


def block_vector(block: Block) -> np.ndarray:
    """Hashed names on the tag path, hashed words weighted by their number, and the shape of the text."""
    x = _path_vector(block.path).copy()
    places = [zlib.crc32(word) % WORD_SIZE for word in block.text.lower().encode().split()]
    x[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(places, minlength=WORD_SIZE) / max(1, len(places))
    size = len(block.text)
    x[-SHAPE_SIZE:] = (np.log1p(size) / 6, block.linked, block.text[-1:] in ".!?", size < 30, 1)
    return x


def _cell(x: np.ndarray, w: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM direction over ``x`` (time, batch, input); padding keeps the state."""
    steps, batch, _ = x.shape
    h = c = np.zeros((batch, HIDDEN), np.float32)
    given = x @ w[:INPUT]
    out, saved = np.zeros((steps, batch, HIDDEN), np.float32), []
    for t in range(steps):
        z = given[t] + h @ w[INPUT:]
        gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
        new = np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        m = mask[t][:, None]
        saved.append((h, c, i, f, o, new, m))
        c = m * (f * c + i * new) + (1 - m) * c
        h = m * (o * np.tanh(c)) + (1 - m) * h
        out[t] = h
    return out, saved


def _cell_gradient(x: np.ndarray, w: np.ndarray, saved: list, above: np.ndarray) -> np.ndarray:
    before = np.array([state[0] for state in saved])
    deltas = np.zeros((len(x), x.shape[1], w.shape[1]), np.float32)
    dh = dc = np.zeros_like(above[0])
    for t in reversed(range(len(x))):
        _, c, i, f, o, new, m = saved[t]
        dh = dh + above[t]
        squashed = np.tanh(f * c + i * new)
        own = m * dh
        d = m * dc + own * o * (1 - squashed**2)
        dz = np.hstack([d * new * i * (1 - i), d * c * f * (1 - f), own * squashed * o * (1 - o), d * i * (1 - new**2)])
        deltas[t] = dz
        dh = (1 - m) * dh + dz @ w[INPUT:].T
        dc = (1 - m) * dc + d * f
    return np.vstack([np.tensordot(a, deltas, ([0, 1], [0, 1])) for a in (x, before)])


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUT), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def _forward(x: np.ndarray, mask: np.ndarray, w: list[np.ndarray]):
    ahead, saved = _cell(x, w[0], mask)
    back, saved_back = _cell(x[::-1], w[1], mask[::-1])
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both, 1 / (1 + np.exp(-(both @ w[2][:-1] + w[2][-1]))), saved, saved_back


def fit(pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 250, batch: int = 48, rate: float = 0.015) -> list[np.ndarray]:
    """Train on ``(block vectors, labels)`` of pages, by Adam on the cross-entropy of the blocks."""
    rng = np.random.default_rng(2)
    w = [(rng.standard_normal((INPUT + HIDDEN, 4 * HIDDEN)) * 0.1).astype(np.float32) for _ in range(2)]
    w.append(np.zeros(2 * HIDDEN + 1, np.float32))
    first, second, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    epochs = -(-steps * batch // max(1, len(pages)))
    for epoch in range(epochs):
        order = rng.permutation(len(pages))
        for k in range(0, len(order), batch):
            some = [pages[j] for j in order[k : k + batch]]
            x, mask = _padded([p[0] for p in some])
            y = np.zeros(mask.shape, np.float32)
            for column, (_, labels) in enumerate(some):
                y[: len(labels), column] = labels
            both, p, saved, saved_back = _forward(x, mask, w)
            # Both kinds of block count alike, however long the main texts are.
            share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (mask - y).sum()))
            error = (p - y) * mask * share
            above = error[:, :, None] * w[2][:-1]
            grads = [
                _cell_gradient(x, w[0], saved, above[:, :, :HIDDEN]),
                _cell_gradient(x[::-1], w[1], saved_back, above[::-1, :, HIDDEN:]),
                np.append(np.einsum("tb,tbh->h", error, both), error.sum()),
            ]
            step += 1
            for j, g in enumerate(grads):
                first[j] = 0.9 * first[j] + 0.1 * g
                second[j] = 0.999 * second[j] + 0.001 * g * g
                w[j] = (w[j] - rate * 0.15 ** (epoch / epochs) * (first[j] / (1 - 0.9**step)) / (np.sqrt(second[j] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w


def structural_labels(blocks: list[Block]) -> list[int]:
    """1 for blocks within an article and no other part, judged by element and class names."""
    parts = [{_PART_OF[n] for n in b.path if n in _PART_OF} for b in blocks]
    return [int(p == {"article"}) for p in parts]


def _excerpt(blocks: list[Block], labels: list[int], longest: int, start: bool) -> tuple[list[Block], list[int]]:
    edge = labels.index(1) if start else len(labels) - labels[::-1].index(1)
    at = max(0, min(edge - longest // 2, len(blocks) - longest))
    return blocks[at : at + longest], labels[at : at + longest]


def _varied(blocks: list[Block], labels: list[int], others: list[str], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The page with other names for its parts and with further blocks that are not main text."""
    chosen = {part: str(rng.choice(names.split())) for part, names in PARTS.items()}
    box = ("div", "section")[int(rng.integers(2))]

    def renamed(path: tuple[str, ...], main: int) -> tuple[str, ...]:
        names = [x for n in path for x in ((box, chosen[_PART_OF[n]]) if n in _PART_OF else (n,))]
        if main:
            names[-1] = str(rng.choice({"p": ["p", "p", "p", "div", "li", "blockquote"], "h1": ["h1", "h2", "h3"]}.get(names[-1], [names[-1]])))
        return tuple(names)

    def shortened(text: str) -> str:
        return text if rng.random() < 0.6 else " ".join(text.split()[: int(rng.integers(2, 14))])

    out = [(Block(renamed(b.path, y), shortened(b.text), b.linked), y) for b, y in zip(blocks, labels)]
    whole = next((b.path for b, y in out if y), ("div",))
    article = whole[: whole.index(chosen["article"]) + 1] if chosen["article"] in whole else whole[:1]
    for part in rng.permutation([p for p in PARTS if p != "article"])[: int(rng.integers(2, 6))]:
        inside = article if rng.random() < 0.4 else ()
        named = str(part) if part in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5 else chosen[part]
        path = (*inside, *(() if named == part else (box,)), named, str(rng.choice(["p", "div", "li", "h3"])))
        at = int(rng.integers(0, len(out) + 1))
        extra = [(Block(path, str(rng.choice(others)), float(rng.random() < 0.3)), 0) for _ in range(int(rng.integers(1, 5)))]
        out[at:at] = extra
    return [b for b, _ in out], [y for _, y in out]


def sample_pages(pages: DataFrame, html: str, most: int) -> list[str]:
    """At most ``most`` different pages of any length, chosen by a hash of their content."""
    places = 1 << 40
    hashed = pages.where(F.length(html) > 0).select(F.pmod(F.xxhash64(html), F.lit(places)).alias("place"), F.col(html).alias("h"))
    different = hashed.agg(F.approx_count_distinct("place", 0.02)).first()[0]
    end = min(places, int(places * (1.1 * most + 6 * most**0.5) / max(1, different)))
    near = hashed.where(F.col("place") < end).groupBy("place").agg(F.min("h").alias("h"))
    return [r.h for r in sorted(near.collect())[:most]]


def train_block_labeller(pages: DataFrame, html: str = "html", most: int = 200, longest: int = 50, variants: int = 4) -> list[np.ndarray]:
    """Fit on at most ``most`` pages and ``variants`` of each.

    Of a page with more than ``longest`` blocks, that many neighbouring ones are
    taken, from where its main text starts or ends.
    """
    read = [read_blocks(h) for h in sample_pages(pages, html, most)]
    labelled = [(b, structural_labels(b)) for b in read if b]
    labelled = [_excerpt(b, y, longest, k % 2 == 0) for k, (b, y) in enumerate(labelled) if any(y)]
    if not labelled:
        text = "This page has no text of its own. It stands in where a corpus has none to learn from."
        labelled = [([Block(("nav", "li"), "Home", 1.0), Block(("article", "p"), text, 0.0), Block(("footer",), "Imprint", 0.0)], [0, 1, 0])]
    others = sorted({b.text[:200] for blocks, _ in labelled for b in blocks})
    rng = np.random.default_rng(4)
    made = [_varied(b, y, others, rng) for b, y in labelled for _ in range(variants)]
    return fit([(np.array([block_vector(b) for b in blocks]), np.array(y)) for blocks, y in labelled + made])


def main_texts(pages: list[str], w: list[np.ndarray]) -> list[str]:
    """The blocks labelled as main text, one on each line; empty if there are none."""
    read = [read_blocks(p) for p in pages]
    out = [""] * len(pages)
    # Pages of like length go together, and padding is bounded.
    order = sorted((k for k in range(len(read)) if read[k]), key=lambda k: len(read[k]))
    while order:
        size = max(1, min(64, 20_000 // len(read[order[-1]])))
        some, order = order[-size:], order[:-size]
        x, mask = _padded([np.array([block_vector(b) for b in read[k]]) for k in some])
        p = _forward(x, mask, w)[1]
        for column, k in enumerate(some):
            out[k] = "\n".join(b.text for b, score in zip(read[k], p[:, column]) if score >= 0.5)
    return out


def extract_main_text(pages: DataFrame, w: list[np.ndarray], html: str = "html", name: str = "text") -> DataFrame:
    """Add ``name``, the main text of each page; empty for a null or empty page."""
    shared = pages.sparkSession.sparkContext.broadcast(w)

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for k in range(0, len(batch), 256):
                out += main_texts([t.decode() for t in texts_of(batch.slice(k, 256))], shared.value)
            yield pa.array(out, pa.string())

    return pages.withColumn(name, F.arrow_udf(extract, "string")(html))
