"""Word phrases that stand together more often than their parts suggest.

Phrases of two to four words are counted per language as flows through a weighted de
Bruijn graph. Its nodes are runs of up to three words and every place of the
corpus adds one edge: the run of four words that begins there, or what is left of the piece
at its end. Only these edges are counted over the shuffle. How often a shorter phrase occurs
is what flows out of its node, that is the sum over the edges that begin with it, those cut
short by the end of a piece included. A phrase whose flow goes on (nearly) whole
through one longer phrase is a step of a path without branches and is folded into it.

Most runs are too rare to matter. A first pass counts pairs and triples of words in
a table of fixed size, in which different ones may share a slot. An edge is cut before
its first rare pair or triple, so most edges are short and add up before they are
shuffled. Shared slots only let rare runs through and never change a result; with many
more words than slots the filter lets nearly all through and the shuffle
carries about 50 bytes a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.columns import hash_words, mix, read, saved, scramble, slices, text_bytes

LONGEST = 4
MIN_COUNT = 30
# A phrase is folded into a longer one that makes up this share of its places, in percent.
FOLDED = 80
TOP = 2000
# The score of a phrase that occurs only as a whole is half of this.
SCALE = 2_000_000

# Slots of the filter; a task holds a byte for each, the broadcast a bit.
SLOTS = 1 << 24
_PART = 1 << 16
_SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes that end a piece, and the classes of bytes in words. NUL belongs to words, so it
# takes the class of a byte that no text has.
_CUTS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORDS = np.where(_CUTS | np.isin(np.arange(256), list(b" \t")), 0, _LOWER).astype(np.uint8)
_WORDS[0] = 0xFF

_PLACES = scramble(LONGEST, 23)
_GRAM = [f"w{i + 1}" for i in range(LONGEST)]


class _Words:
    """The words of some texts: hashes, places, and which stand before another of their piece."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, langs: np.ndarray):
        self.hashes, first = hash_words(offsets, data, _WORDS)
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.lower = _LOWER[data[offsets[0]:offsets[-1]]]
        ends = offsets - offsets[0]
        inside = np.concatenate([[False], _WORDS[data[offsets[0]:offsets[-1]]] != 0, [False]])
        edge = inside[1:] != inside[:-1]
        begins, stops = edge & inside[1:], edge & inside[:-1]
        # Words also end where their text does.
        met = ends[1:-1][inside[ends[1:-1]] & inside[ends[1:-1] + 1]]
        begins[met] = stops[met] = True
        self.begin, self.end = np.flatnonzero(begins), np.flatnonzero(stops)
        piece = np.cumsum(_CUTS[self.lower])[self.begin] if len(self.begin) else self.begin
        self.joined = np.zeros(len(self.begin), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.seed = langs[self.text]

    def after(self, values: np.ndarray, steps: int) -> np.ndarray:
        """``values`` of the words some steps further on; zero past the last."""
        moved = np.zeros_like(values)
        moved[:len(values) - steps] = values[steps:]
        return moved

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the pair and triple that begin at each word, and whether they exist."""
        pair = mix(self.seed + self.hashes * _PLACES[0] + self.after(self.hashes, 1) * _PLACES[1])
        triple = mix(pair + self.after(self.hashes, 2) * _PLACES[2])
        return pair, triple, self.joined, self.joined & self.after(self.joined, 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array]]:
    """Words of some texts at a time, with the languages of those texts."""
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())
                          for lang in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
        offsets, data = text_bytes(batch.column(0))
        for a, b in slices(offsets, _SLICE_BYTES):
            yield _Words(offsets[a:b + 1], data, seeds[a:b]), batch.column(1)[a:b]


def _add(held: np.ndarray, at: np.ndarray | slice, more: np.ndarray, enough: int) -> None:
    """Adds counts to single bytes that stop at ``enough``."""
    held[at] = np.minimum(held[at].astype(np.int64) + more, enough)


def _survey(slots: int, enough: int) -> Callable:
    """Counts of a task's pairs and triples by slot, and the spelling of its words."""
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "counts", "word", "spelling"]
        counts, known = np.zeros(slots, np.uint8), np.zeros(0, np.uint64)
        for words, _ in _slices(batches):
            pair, triple, has_pair, has_triple = words.runs()
            slot = np.concatenate([pair[has_pair], triple[has_triple]]) & np.uint64(slots - 1)
            _add(counts, *np.unique(slot.astype(np.int64), return_counts=True), enough)
            found, at = np.unique(words.hashes, return_index=True)
            new = ~np.isin(found, known, assume_unique=True)
            found, at = found[new], at[new]
            known = np.concatenate([known, found])
            raw = words.lower.tobytes()
            spelt = [raw[a:b] for a, b in zip(words.begin[at].tolist(), words.end[at].tolist(), strict=True)]
            yield pa.record_batch([pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.binary()),
                                   pa.array(found.view(np.int64)), pa.array(spelt, pa.binary())], names=names)
        size = min(slots, _PART)
        for part in range(slots // size):
            some = counts[part * size:(part + 1) * size]
            if some.any():
                yield pa.record_batch([pa.array([part]), pa.array([some.tobytes()], pa.binary()),
                                       pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary())], names=names)

    return survey


def _frequent_slots(parts: DataFrame, slots: int, enough: int) -> bytes:
    """One bit for every slot that is full enough over the whole table."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = np.frombuffer(counts.as_buffer(), np.uint8)
                _add(total.setdefault(part, np.zeros(len(counts), np.uint8)), slice(None), counts, enough)
        for part, counts in total.items():
            yield pa.record_batch([pa.array([part]), pa.array([np.packbits(counts >= enough).tobytes()])],
                                  names=["part", "bits"])

    size = min(slots, _PART)
    bits = np.zeros((slots // size, size // 8), np.uint8)
    for row in parts.repartition(F.col("part")).mapInArrow(add, "part long, bits binary").toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.tobytes()


def _edges(frequent: bytes) -> Callable:
    """The longest run of words from every place that has no rare pair or triple, counted by slice."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.unpackbits(np.frombuffer(frequent, np.uint8)).astype(bool)
        for words, langs in _slices(batches):
            if not len(words.hashes):
                continue
            pair, triple, has_pair, has_triple = words.runs()
            slot = np.uint64(len(full) - 1)
            has_pair = has_pair & full[(pair & slot).astype(np.int64)]
            has_triple = has_triple & has_pair & words.after(has_pair, 1) & full[(triple & slot).astype(np.int64)]
            gram = [words.hashes]
            for steps, inside in enumerate((has_pair, has_triple, has_triple & words.after(has_triple, 1)), 1):
                gram.append(np.where(inside, words.after(words.hashes, steps), np.uint64(0)))
            key = words.seed.copy()
            for place, word in zip(_PLACES, gram, strict=True):
                key = mix(key + word * place)
            order = np.argsort(key)
            gram, text, seed = [word[order] for word in gram], words.text[order], words.seed[order]
            fresh = np.ones(len(order), bool)
            fresh[1:] = np.any([column[1:] != column[:-1] for column in (*gram, seed)], axis=0)
            at = np.flatnonzero(fresh)
            yield pa.record_batch([langs.take(pa.array(text[at])), *(pa.array(word[at].view(np.int64)) for word in gram),
                                   pa.array(np.diff(np.append(at, len(order))))], names=["lang", *_GRAM, "n"])

    return edges


def _fold_paths(phrases: DataFrame) -> DataFrame:
    """Phrases of several words but for those that (nearly) always stand in one longer phrase.

    Phrases that are longer by one word suffice: whatever stands in one longer by two
    stands in the one between, which is at least as frequent.
    """
    size = F.size("words")
    longer = phrases.where(size > 2)
    ways = (longer.select("lang", F.slice("words", 1, size - 1).alias("words"), "n")
            .union(longer.select("lang", F.slice("words", 2, size - 1).alias("words"), "n"))
            .groupBy("lang", "words").agg(F.max("n").alias("onward")))
    return (phrases.where(size > 1).join(ways, ["lang", "words"], "left")
            .where(F.col("onward").isNull() | (F.col("onward") * 100 < F.col("n") * FOLDED)).drop("onward"))


def _exact_ratio(scale: int, part: Column, whole: Column) -> Column:
    """``scale * part / whole`` without its fraction, in decimals of 38 digits."""
    return F.call_function("div", F.lit(scale).cast("decimal(10,0)") * part.cast("decimal(20,0)"),
                           whole.cast("decimal(20,0)"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, slots: int = SLOTS) -> DataFrame:
    """The best phrases of each language, scored by how they hold together.

    ``docs`` has ``text`` and ``lang``; null languages are ``und`` and null texts empty. A-Z
    count as small letters. Texts are cut at ``.,;:!?`` and line ends into pieces, and those at
    spaces and tabs into words. A phrase of two to four words that occurs ``min_count``
    times or more scores ``2000000 * a / (l + r)``, where ``a`` counts the phrase and
    ``l`` and ``r`` its first and second part, at the cut where that is lowest. Ties go to
    the shorter first part, and in the ranking to the more frequent phrase, then by text.
    Words are compared by 64-bit hashes. Other columns are ignored; an empty table
    gives no rows. ``slots`` is a power of two.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` all words of the language.
    """
    texts = docs.select(F.col("text").cast("string"), F.coalesce("lang", F.lit("und")).alias("lang"))
    enough = min(min_count, 255)
    surveyed = saved(texts.mapInArrow(_survey(slots, enough), "part long, counts binary, word long, spelling binary"),
                     "phrase-words")
    frequent = _frequent_slots(surveyed.where("part IS NOT NULL").select("part", "counts"), slots, enough)
    edges = saved(texts.mapInArrow(_edges(frequent), f"lang string, {', '.join(f'{w} long' for w in _GRAM)}, n long")
                  .groupBy("lang", *_GRAM).agg(F.sum("n").alias("n")), "phrase-edges")

    def flow(size: int) -> DataFrame:
        """What flows out of the nodes of ``size`` words; the longest phrases are whole edges, summed up already."""
        begun = edges.where(F.col(_GRAM[size - 1]) != 0)
        if size < LONGEST:
            begun = begun.groupBy("lang", *_GRAM[:size]).agg(F.sum("n").alias("n"))
        return begun.where(F.col("n") >= min_count).select("lang", F.array(*_GRAM[:size]).alias("words"), "n")

    phrases = flow(1)
    for size in range(2, LONGEST + 1):
        phrases = phrases.union(flow(size))
    phrases = saved(phrases, "phrases")

    side = lambda name: phrases.select("lang", F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    size = F.size("words")
    cuts = (_fold_paths(phrases).withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("l_words", F.slice("words", F.lit(1), F.col("cut")))
            .withColumn("r_words", F.slice("words", F.col("cut") + 1, size - F.col("cut")))
            .join(side("l"), ["lang", "l_words"]).join(side("r"), ["lang", "r_words"]))
    scored = (cuts.withColumn("score", _exact_ratio(SCALE, F.col("a"), F.col("l") + F.col("r")))
              .groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
              .select("lang", "words", "a", "lowest.score", "lowest.l", "lowest.r"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Phrases that tie for the last place are all kept until their text decides.
    leading = saved(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top), "phrases-leading")

    used = leading.select("lang", "words", F.posexplode("words").alias("at", "word"))
    spelling = (surveyed.where("word IS NOT NULL").join(used.select("word").distinct(), "word", "left_semi")
                .select("word", F.col("spelling").cast("string").alias("spelling")).distinct())
    spelt = (used.join(spelling, "word").groupBy("lang", "words")
             .agg(F.sort_array(F.collect_list(F.struct("at", "spelling"))).alias("spelt"))
             .select("lang", "words", F.array_join(F.col("spelt.spelling"), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    return (leading.join(spelt, ["lang", "words"]).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the whole ``documents`` table."""
    return collocations(read(spark, folder, "documents"))
