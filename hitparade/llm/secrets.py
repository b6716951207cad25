"""Finding credentials in texts, with a random forest that removes false positives.

Any long token with a digit may be a secret, and so may whatever is assigned to a
credential's name. A random forest decides from its
length, how its characters follow each other, how much of it dictionary words
cover, the file path and the neighbouring words. It is trained on labelled
findings; ``label_findings`` gives such labels where formats and assignments
leave no doubt, and reviewed findings can be passed instead.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.text import text_udf

SHORTEST = 12
CONTEXT = 40
MASK = "[SECRET]"
#: Published prefixes of providers' credentials.
PROVIDERS = re.compile(rb"(AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|xox[abprs]-|sk_live_|rk_live_|AIza|SG\.|npm_|hf_)[A-Za-z0-9_\-]{12,}$")
CREDENTIAL = set(b"password passwd pwd secret token apikey api_key key auth credential credentials bearer private".split())
HARMLESS = set(b"commit sha sha1 sha256 md5 checksum digest hash uuid guid id order invoice card phone isbn version build etag revision".split())
PLACEHOLDER = re.compile(rb"example|sample|dummy|changeme|placeholder|xxxx|1234567|your[_-]?", re.I)
FIXTURE = re.compile(rb"test|example|sample|fixture|mock|doc|lock|\.min\.|vendor", re.I)
#: The value assigned to a credential's name: within its quotes, or up to white space and closing punctuation.
ASSIGNED = re.compile(
    rb"(?<![a-z0-9])(?:" + b"|".join(sorted(CREDENTIAL, reverse=True)) + rb")[\"']?\s*(?::=|=>|[=:])\s*"
    rb"(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"']\S*?)(?=[,;)\]}\"']*(?:\s|\Z)))",
    re.I,
)

_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *b"_-+/"]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


@dataclass(frozen=True)
class Finding:
    start: int
    value: bytes
    before: bytes
    after: bytes
    path: bytes = b""


def find_candidates(text: bytes, path: bytes = b"") -> list[Finding]:
    """Tokens of at least ``SHORTEST`` letters, digits or ``_-+/`` that hold a digit, and values assigned to credentials.

    They are ordered by their start, the longer first; a value may hold tokens. Offsets are in bytes.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _TOKEN[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    long = (ends - starts >= SHORTEST) & (digits[ends] > digits[starts])
    spans = {*zip(starts[long].tolist(), ends[long].tolist()), *(m.span(m.lastindex) for m in ASSIGNED.finditer(text))}
    return [
        Finding(a, text[a:b], text[max(0, a - CONTEXT) : a], text[b : b + CONTEXT], path)
        for a, b in sorted(spans, key=lambda span: (span[0], -span[1]))
    ]


def _words(context: bytes) -> list[bytes]:
    return re.findall(rb"[a-z0-9_]+", context.lower())


def label_findings(found: Finding) -> int | None:
    """1 for a certain secret, 0 for a certain false positive, None where only a reader could tell."""
    near = _words(found.before)[-2:]
    if PLACEHOLDER.search(found.value) or found.value.isdigit() or HARMLESS & set(near):
        return 0
    if found.value.isalpha() and re.search(rb":\s+$", found.before):
        return 0  # prose such as "the key: patience"
    assigned = re.search(rb"[=:]\s*[\"']?$", found.before) and CREDENTIAL & set(near) and re.search(rb"\d", found.value)
    return 1 if assigned or PROVIDERS.match(found.value) else None


@dataclass(frozen=True)
class SecretModel:
    """A forest with the character transitions and the dictionary of ordinary text."""

    surprise: np.ndarray
    dictionary: frozenset
    trees: list

    def features(self, found: Finding) -> list[float]:
        value = found.value
        data = np.frombuffer(value, np.uint8)
        kind = np.select([_DIGIT[data], (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)], [0, 1, 2], 3)
        share = np.bincount(np.frombuffer(value, np.uint8)) / len(value)
        share = share[share > 0]
        low = np.frombuffer(value.lower(), np.uint8)
        parts = re.findall(rb"[a-z]{4,}", value.lower())
        near = _words(found.before)[-2:]
        return [
            len(value),
            *(np.bincount(kind, minlength=4)[:3] / len(value)),
            float((kind[1:] != kind[:-1]).mean()) if len(value) > 1 else 0.0,
            float(-(share * np.log2(share)).sum()),
            float(self.surprise[low[:-1], low[1:]].mean()) if len(value) > 1 else 0.0,
            sum(len(p) for p in parts if p in self.dictionary) / len(value),
            len(CREDENTIAL & set(near)),
            len(HARMLESS & set(near)),
            float(found.before.rstrip(b" \"'")[-1:] in (b"=", b":")),
            float(found.before[-1:] in (b'"', b"'")),
            float(bool(PLACEHOLDER.search(value))),
            value.count(b"/"),
            float(bool(FIXTURE.search(found.path))),
        ]

    def score(self, found: Finding) -> float:
        """Share of the forest's votes for a secret."""
        x = self.features(found)
        votes = 0.0
        for tree in self.trees:
            while isinstance(tree, tuple):
                feature, cut, below, above = tree
                tree = below if x[feature] <= cut else above
            votes += tree
        return votes / max(1, len(self.trees))

    def secrets(self, text: bytes, path: bytes, least: float) -> Iterator[tuple[Finding, float]]:
        """The candidates that score at least ``least``, with their scores, none within another."""
        done = 0
        for found in find_candidates(text, path):
            if found.start >= done and (score := self.score(found)) >= least:
                done = found.start + len(found.value)
                yield found, score


def _tree(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int):
    """A decision tree as nested ``(feature, cut, below, above)``; leaves are shares of secrets."""
    if depth == 0 or len(y) < 4 or y.min() == y.max():
        return float(y.mean())
    best = (np.inf, 0, 0.0)
    for feature in rng.permutation(x.shape[1])[: int(np.ceil(x.shape[1] ** 0.5))]:
        order = np.argsort(x[:, feature], kind="stable")
        value, ones = x[order, feature], np.cumsum(y[order])
        splits = np.flatnonzero(value[1:] > value[:-1])
        if len(splits) == 0:
            continue
        n, left, right = len(y), ones[splits], ones[-1] - ones[splits]
        size = splits + 1
        impurity = left * (1 - left / size) + right * (1 - right / (n - size))
        k = int(impurity.argmin())
        if impurity[k] < best[0]:
            best = (float(impurity[k]), int(feature), float(value[splits[k]] + value[splits[k] + 1]) / 2)
    if best[0] == np.inf:
        return float(y.mean())
    below = x[:, best[1]] <= best[2]
    return best[1], best[2], _tree(x[below], y[below], rng, depth - 1), _tree(x[~below], y[~below], rng, depth - 1)


def _assignments(count: int, words: list[bytes], rng: np.random.Generator) -> list[tuple[Finding, int]]:
    """Made-up assignments of passwords as people choose them, and as many lines of prose that look like one."""
    names, signs = sorted(CREDENTIAL), np.frombuffer(bytes(range(33, 127)).translate(None, b"\"'"), np.uint8)
    out = []
    for k in range(count):
        name = names[rng.integers(len(names))]
        some = [words[j] for j in rng.integers(0, len(words), 3)]
        value = (some[0] + b"%d" % rng.integers(1000), b"-".join(some), rng.choice(signs, rng.integers(6, 20)).tobytes())[k % 3]
        before = name + (b"=", b'="', b": ", b'": "', b" = '")[rng.integers(5)]
        out += [(Finding(0, value, before, b""), 1), (Finding(0, some[1], b"the " + name + b": ", b" " + some[2]), 0)]
    return out


def fit(findings: list[Finding], labels: list[int], trees: int = 40, depth: int = 8) -> SecretModel:
    """Train on labelled findings; transitions and dictionary come from the words around them.

    Made-up assignments are added, since a corpus may have too few to learn from.
    """
    around = Counter(w for f in findings for w in re.findall(rb"[a-z]{2,}", (f.before + b" " + f.after).lower()))
    counts = np.full((256, 256), 0.1)
    for word, n in around.items():
        codes = np.frombuffer(word, np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), n)
    surprise = -np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    model = SecretModel(surprise, frozenset(w for w in around if len(w) > 3), [])
    rng = np.random.default_rng(3)
    made = _assignments(max(100, len(findings) // 4), sorted(model.dictionary) or [b"word"], rng)
    x = np.array([model.features(f) for f in [*findings, *(f for f, _ in made)]])
    y = np.array([*labels, *(label for _, label in made)], float)
    classes = [np.flatnonzero(y == label) for label in (0, 1) if (y == label).any()]
    for _ in range(trees):
        rows = np.concatenate([rng.choice(c, len(c)) for c in classes])
        model.trees.append(_tree(x[rows], y[rows], rng, depth))
    return model


def _with_path(docs: DataFrame, text: str, path: str | None):
    """The text column, behind its path and a zero byte where there is one."""
    return F.col(text) if path is None else F.concat(F.coalesce(path, F.lit("")), F.lit("\0"), F.coalesce(text, F.lit("")))


def _split(value: bytes, has_path: bool) -> tuple[bytes, bytes]:
    head, _, rest = value.partition(b"\0") if has_path else (b"", b"", value)
    return head, rest


def train_secret_model(docs: DataFrame, text: str = "text", path: str | None = None, most: int = 5000) -> SecretModel:
    """Fit on the surely labelled findings of at most ``most`` texts of each label, chosen by hash."""

    def start():
        def labelled(value: bytes) -> tuple[list]:
            file, value = _split(value, path is not None)
            found = [(f, label_findings(f)) for f in find_candidates(value, file)]
            return ([{"value": f.value, "before": f.before, "after": f.after, "path": f.path, "label": y} for f, y in found if y is not None],)

        return labelled

    names = ["value", "before", "after", "path"]
    fields = {"f": pa.list_(pa.struct([*[(n, pa.binary()) for n in names], ("label", pa.int64())]))}
    kind = f"struct<f:array<struct<{','.join(f'{n}:binary' for n in names)},label:long>>>"
    rows = docs.select(F.inline(text_udf(start, fields, kind)(_with_path(docs, text, path))["f"])).distinct()
    picked = [r for y in (0, 1) for r in rows.where(F.col("label") == y).orderBy(F.xxhash64(*names), *names).limit(most).collect()]
    return fit([Finding(0, *(bytes(r[n]) for n in names)) for r in picked], [r.label for r in picked])


def scan_secrets(docs: DataFrame, model: SecretModel, text: str = "text", path: str | None = None, least: float = 0.5, name: str = "secrets") -> DataFrame:
    """Add ``name``: an array of each text's secrets ``(start, length, score, sha256)``, in order.

    ``start`` counts characters from 0. The secrets themselves are not repeated,
    only their digests. A null or clean text has an empty array.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def secrets(value: bytes) -> tuple[list]:
            file, value = _split(value, path is not None)
            out = []
            for found, score in model.secrets(value, file, least):
                at, length = (len(part.decode("utf-8", "ignore")) for part in (value[: found.start], found.value))
                out.append({"start": at, "length": length, "score": score, "sha256": hashlib.sha256(found.value).hexdigest()})
            return (out,)

        return secrets

    fields = {"s": pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64()), ("sha256", pa.string())]))}
    kind = "struct<s:array<struct<start:long,length:long,score:double,sha256:string>>>"
    return docs.withColumn(name, text_udf(start, fields, kind)(_with_path(docs, text, path))["s"])


def mask_secrets(docs: DataFrame, model: SecretModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Replace every secret in ``text`` by ``MASK``; null texts stay null and other columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def masked(value: bytes) -> tuple[str]:
            parts, done = [], 0
            for found, _ in model.secrets(value, b"", least):
                parts += [value[done : found.start], MASK.encode()]
                done = found.start + len(found.value)
            return ((b"".join(parts) + value[done:]).decode("utf-8", "replace"),)

        return masked

    clean = text_udf(start, {"t": pa.string()}, "struct<t:string>")(F.col(text))["t"]
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), clean))
