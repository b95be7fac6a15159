"""Personal data in texts: fixed patterns, and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers. They miss numbers that
stand side by side, which a pattern takes for one, and later mentions in another form,
such as a phone number without its country code. The random field finds those. Its nodes
are the tokens that hold a digit or an at sign. Neighbours share a potential for how
labels follow one another, and distant tokens with the same text or last digits share one
for equal labels, so what is clear at one place of a document decides the others. Loopy
belief passing between all of them gives each token its label.

The field is trained on examples from the texts themselves: what the patterns
find, and other tokens with digits, set side by side in many orders.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.columns import read, text_slices

KINDS = ("email", "ip", "card", "phone")
# Rows whose texts give examples, chosen by a hash of their id, and examples of each kind.
TRAINING_ROWS = 8_000
EXAMPLES = 500
# Training texts made from them, and steps of training.
TRAINING_TEXTS = 1_500
STEPS = 150
# Rounds of belief passing. A label then reaches this many tokens along a row of numbers.
ROUNDS = 10
# Tokens looked at together; longer documents are read in parts of this size.
TOKENS = 1 << 15

SPANS = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"\(?[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]\S*")
_CORE = re.compile(r"[+(]?[0-9A-Za-z](?:\S*[0-9A-Za-z)])?")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Labels: no personal data, whole tokens, and first and further tokens of numbers.
_LABELS = (None, "email", "ip", "card", "card", "phone", "phone")
_FIRST = {"email": 1, "ip": 2, "card": 3, "phone": 5}
_FURTHER = {3: 4, 4: 4, 5: 6, 6: 6}
_SAME = np.array([[a == b for b in _LABELS] for a in _LABELS], float)
_BUCKETS = 1 << 10


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_card(text: str) -> bool:
    digits = _NOT_DIGITS.sub("", text)
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_phone(text: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; works from the at signs, so long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_matches(text: str) -> list[tuple[str, int, int, bool]]:
    """All matches as (kind, start, end, whether the match passes the check of its kind)."""
    return [*(("email", a, b, True) for a, b in _emails(text)),
            *((kind, m.start(), m.end(), check(m[0]))
              for kind, pattern, check in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone))
              for m in pattern.finditer(text))]


def _tokens(text: str) -> list[tuple[int, int]]:
    """Tokens with a digit or an at sign, without the punctuation around them."""
    found, last = [], 0
    for mark in _MARKED.finditer(text):
        start = mark.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = mark.end()
        core = _CORE.search(text, start, last)
        if core:
            found.append(core.span())
    return found


def _features(token: str, before: bool, after: bool) -> list[int]:
    """Buckets of what describes a token; ``before`` and ``after``: one stands right beside it."""
    digits = _NOT_DIGITS.sub("", token)
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]", "9", token[:40]))
    parts = token.count(".") == 3 and _IP.fullmatch(token) is not None and _is_ip(token)
    named = ("any", f"shape {shape}", f"digits {min(len(digits), 20)}", f"card {_is_card(digits)}", f"parts {parts}",
             f"address {'@' in token}", f"before {before} {token[:1] in '+('}", f"after {after} {len(digits)}")
    return [zlib.crc32(name.encode()) % _BUCKETS for name in named]


class Graph(NamedTuple):
    features: np.ndarray  # buckets of each token
    beside: np.ndarray    # pairs of tokens with one space between them
    alike: np.ndarray     # pairs of tokens with equal text or last digits


def _graph(texts: list[tuple[str, list[tuple[int, int]]]]) -> Graph:
    """The field of some texts, given with their tokens; no pair crosses texts."""
    features, beside, alike = [], [], []
    for text, tokens in texts:
        first, seen = len(features), {}
        touching = [text[a[1]:b[0]] == " " for a, b in zip(tokens, tokens[1:], strict=False)]
        for i, (a, b) in enumerate(tokens):
            node, token = first + i, text[a:b]
            before = i > 0 and touching[i - 1]
            features.append(_features(token, before, i < len(touching) and touching[i]))
            if before:
                beside.append((node - 1, node))
            digits = _NOT_DIGITS.sub("", token)
            same = digits[-7:] if len(digits) >= 7 else token.lower()
            if len(same) >= 4:
                # Each mention is tied to the one before, so many of them make no more pairs than mentions.
                if same in seen:
                    alike.append((seen[same], node))
                seen[same] = node
    pairs = lambda found: np.array(found, np.int64).reshape(-1, 2)
    return Graph(np.array(features, np.int64), pairs(beside), pairs(alike))


class Field(NamedTuple):
    """Weights of token descriptions, of labels side by side, and of equal labels of tokens alike."""
    tokens: np.ndarray
    beside: np.ndarray
    alike: np.ndarray


def _beliefs(graph: Graph, field: Field) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of the labels of each token, and of each pair of neighbours and of tokens alike."""
    own = field.tokens[graph.features].sum(axis=1)
    factors = [field.beside, field.alike[:, None] * _SAME]
    first, second = np.concatenate([graph.beside, graph.alike]).T
    source, target = np.concatenate([first, second]), np.concatenate([second, first])
    pairs, near = len(first), len(graph.beside)
    turned = np.roll(np.arange(2 * pairs), pairs)
    groups = [(slice(0, near), factors[0]), (slice(near, pairs), factors[1]),
              (slice(pairs, pairs + near), factors[0].T), (slice(pairs + near, 2 * pairs), factors[1].T)]
    passed = np.zeros((2 * pairs, len(_LABELS)))
    for last in [False] * ROUNDS + [True]:
        belief = own.copy()
        np.add.at(belief, target, passed)
        told = belief[source] - passed[turned]
        told -= told.max(axis=1, keepdims=True)
        if last:
            break
        for some, factor in groups:
            sent = np.log(np.exp(told[some]) @ np.exp(factor) + 1e-30)
            passed[some] = (passed[some] + sent - sent.max(axis=1, keepdims=True)) / 2
    share = lambda x, axes: np.exp(x - x.max(axis=axes, keepdims=True)) / \
        np.exp(x - x.max(axis=axes, keepdims=True)).sum(axis=axes, keepdims=True)
    joint = [share(told[:pairs][some, :, None] + told[pairs:][some, None, :] + factor, (1, 2))
             for some, factor in groups[:2]]
    return share(belief, (1,)), joint[0], joint[1]


def _labelled_texts(examples: dict[str, list[str]], seed: int = 1) -> Iterator[tuple[str, list[tuple[int, int]], list[int]]]:
    """Texts made from examples in random order, with their tokens and labels."""
    rng = np.random.default_rng(seed)
    kinds = sorted(examples)
    for _ in range(TRAINING_TEXTS):
        text, spans, held = "", [], []
        for _ in range(rng.integers(1, 6)):
            kind = kinds[rng.integers(len(kinds))]
            item = examples[kind][rng.integers(len(examples[kind]))]
            choice = rng.random()
            if held and choice < 0.3:
                # A later mention; phone numbers often lose their country code and marks.
                kind, item = held[rng.integers(len(held))]
                if kind == "phone":
                    item = _NOT_DIGITS.sub("", item)[-10:]
            elif choice > 0.85:
                kind, item = "", "".join(map(str, rng.integers(0, 10, rng.integers(1, 13))))
            held.append((kind, item))
            text += " " if rng.random() < 0.6 else " and "
            spans.append((len(text), len(text) + len(item), kind))
            text += item
        tokens, labels = _tokens(text), []
        for start, _ in tokens:
            a, _, kind = next(span for span in spans if span[0] <= start < span[1])
            begins = not labels or a > before
            labels.append(_FIRST.get(kind, 0) if begins else _FURTHER.get(labels[-1], labels[-1]))
            before = a
        yield text, tokens, labels


def train(examples: dict[str, list[str]]) -> Field | None:
    """The most likely field for examples of each kind and of other tokens (kind ""); none without examples."""
    if not any(examples.get(kind) for kind in KINDS):
        return None
    made = list(_labelled_texts({kind: found for kind, found in examples.items() if found}))
    graph = _graph([(text, tokens) for text, tokens, _ in made])
    labels = np.array([label for _, _, some in made for label in some])
    size = len(_LABELS)
    field = Field(np.zeros((_BUCKETS, size)), np.zeros((size, size)), np.zeros(size))
    seen = Field(*map(np.zeros_like, field))
    truth, pair_truth = np.eye(size)[labels], lambda pairs: np.eye(size * size)[
        labels[pairs[:, 0]] * size + labels[pairs[:, 1]]].reshape(-1, size, size)
    beside, alike = pair_truth(graph.beside).sum(axis=0), pair_truth(graph.alike).sum(axis=0)
    for _ in range(STEPS):
        single, near, far = _beliefs(graph, field)
        tokens = np.zeros_like(field.tokens)
        np.add.at(tokens, graph.features, (truth - single)[:, None, :])
        # One weight per label for agreeing, shared by the labels of one kind.
        agree = ((alike - far.sum(axis=0)) * _SAME).sum(axis=1) @ _SAME
        for weights, total, gain in zip(field, seen, (tokens, beside - near.sum(axis=0), agree), strict=True):
            gain = gain - 0.1 * weights
            total += gain ** 2
            weights += 0.5 * gain / np.sqrt(total + 1e-9)
    return field


def fit(docs: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Field | None:
    """A field trained on examples from the ``rows`` texts with the smallest hash of their id.

    At most ``EXAMPLES`` of a kind reach the driver, each of at most 64 characters.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                found = []
                for text in map(bytes.decode, texts):
                    matches = pattern_matches(text)
                    found += [(kind, text[a:b]) for kind, a, b, passed in matches if passed]
                    taken = sorted((a, b) for kind, a, b, passed in matches if passed or b - a > 8)
                    ends = np.maximum.accumulate([0, *(b for _, b in taken)])
                    places = np.searchsorted([a for a, _ in taken], [b for _, b in _tokens(text)])
                    found += [("", text[a:b]) for (a, b), place in zip(_tokens(text), places, strict=True)
                              if ends[place] <= a]
                found = [pair for pair in found if len(pair[1]) <= 64]
                yield pa.record_batch([pa.array([part[i] for part in found], pa.string()) for i in (0, 1)],
                                      names=["kind", "example"])

    chosen = docs.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(rows).distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("example"), "example")
    taken = (docs.join(F.broadcast(chosen), id_col, "left_semi").select(F.col(text_col).cast("string"))
             .mapInArrow(examples, "kind string, example string").distinct()
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= EXAMPLES))
    found: dict[str, list[str]] = {}
    for row in taken.orderBy("kind", "place").collect():
        found.setdefault(row.kind, []).append(row.example)
    return train(found)


_CHECKS = {"email": lambda text: list(_emails(text)) == [(0, len(text))],
           "ip": lambda text: _IP.fullmatch(text) is not None and _is_ip(text),
           "card": lambda text: _CARD.fullmatch(text) is not None and _is_card(text),
           "phone": lambda text: (_PHONE.fullmatch(text) or _LOCAL_PHONE.fullmatch(text)) is not None and _is_phone(text)}


def _label(texts: list[tuple[str, list[tuple[int, int]]]], field: Field) -> Iterator[list[tuple[str, int, int]]]:
    """Spans of personal data of each text by the labels of its tokens."""
    graph = _graph(texts)
    labels = _beliefs(graph, field)[0].argmax(axis=1).tolist() if len(graph.features) else []
    joined = set(graph.beside[:, 1].tolist())
    node = 0
    for text, tokens in texts:
        spans: list[tuple[str, int, int]] = []
        before = 0
        for a, b in tokens:
            label = labels[node]
            if spans and node in joined and label in (4, 6) and _FURTHER.get(before) == label:
                spans[-1] = (spans[-1][0], spans[-1][1], b)
            elif label:
                spans.append((_LABELS[label], a, b))
            before = label
            node += 1
        yield [(kind, a, b) for kind, a, b in spans if _CHECKS[kind](text[a:b])]


def spans_of(texts: list[str], field: Field | None) -> list[list[tuple[str, int, int, bool]]]:
    """Personal data of each text as (kind, start, end, found by a pattern), by kind and start.

    What the field finds is added where no span of a pattern overlaps it.
    """
    found = [[(kind, a, b, True) for kind, a, b, passed in pattern_matches(text) if passed] for text in texts]
    if field is not None:
        waiting, held = [], 0

        def add() -> None:
            for (number, _, _), spans in zip(waiting, _label([part[1:] for part in waiting], field), strict=True):
                fixed = sorted((a, b) for _, a, b, by_pattern in found[number] if by_pattern)
                ends = np.maximum.accumulate([0, *(b for _, b in fixed)])
                places = np.searchsorted([a for a, _ in fixed], [b for _, _, b in spans])
                found[number] += [(kind, a, b, False) for (kind, a, b), place in zip(spans, places, strict=True)
                                  if ends[place] <= a]

        for number, text in enumerate(texts):
            tokens = _tokens(text)
            for at in range(0, len(tokens), TOKENS):
                part = tokens[at:at + TOKENS]
                if held + len(part) > TOKENS:
                    add()
                    waiting, held = [], 0
                waiting.append((number, text, part))
                held += len(part)
        add()
    return [sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:])) for spans in found]


def find_private(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: the id column and ``spans``.

    Starts and ends count characters, the end is not part of the span. Without a field only
    patterns are used. Null texts are empty; repeated rows and null ids are kept, other
    columns ignored. An empty table gives no rows.
    """
    schema = pa.schema([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                found = spans_of([text.decode() for text in texts], field)
                flat = [span for spans in found for span in spans]
                columns = [pa.array([span[i] for span in flat], kind.type) for i, kind in enumerate(schema)]
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.record_batch([batch.column(0)[first:first + len(texts)], pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(columns, fields=list(schema)))], names=[id_col, "spans"])

    return (docs.select(F.col(id_col), F.col(text_col).cast("string"))
            .mapInArrow(find, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, spans {SPANS}"))


def documents_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table.

    ``n_email`` to ``n_phone`` and ``base_sha256`` are about what the patterns find, ``spans``
    lists everything as ``kind:start:end``, and ``n_added`` counts what the field adds.
    """
    docs = read(spark, folder, "documents")
    found = find_private(docs, fit(docs))
    base = F.filter("spans", lambda span: span["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), (F.size("spans") - F.size(base)).cast("long").alias("n_added"))
