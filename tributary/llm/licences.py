"""Licence labels for texts, from a positional index of rare licence words.

A template is a phrase or statement by which a licence names itself. The words
of all templates are weighed by how few documents of the corpus have them
(inverse document frequency), and each template is indexed under its rarest
words with their positions in it. A text is then searched only at its rare
licence words: every hit gives the place where the template would start, hits
of one template that agree on a place are one candidate, and the template's key
phrase must stand there word for word.

Words are runs of letters, digits and non-ASCII characters; A to Z are lowered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.columns import byte_classes, hash_words, read, slices, text_bytes, word_hash

WORDS = byte_classes("words")


class Template(NamedTuple):
    label: str
    text: str
    key: str  # must match word for word
    name_only: bool = False  # the bare name of a licence, no statement of terms


# Names of licences that count wherever they stand.
NAMES = (
    Template("mit", "mit license", "mit license", True),
    Template("apache", "apache license", "apache license", True),
    Template("gpl", "general public license", "general public license", True),
)

# Statements by which works declare their licence.
STATEMENTS = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3",
             "general public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2",
             "general public license version 2"),
    *(Template(f"gpl-{version}.0", f"under the terms of the {notice} of the license", notice)
      for version in (3, 2) for which in ("either version", "version")
      for notice in [f"gnu general public license as published by the free software foundation {which} {version}"]),
    Template("mit-terms", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files", "free of charge to any person"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
             "permitted", "source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or "
             "without fee is hereby granted", "distribute this software for any purpose"),
    Template("cc-by", "licensed under cc by 4 0", "under cc by 4"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "under cc by sa"),
)

# Rarest words under which a template is indexed.
ANCHORS = 3
# Least share of a statement's words that must stand at their place.
LEAST_SHARE = 0.75
# Confidence that a licence applies where only its name is found.
NAME_SCORE = 0.5

FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
         "base_labels string, labels string, score double")


class _Posting(NamedTuple):
    label: str
    name_only: bool
    words: np.ndarray  # hash of each word
    key: slice
    anchors: list[int]  # positions of its rarest words


def _template_words(templates: tuple[Template, ...]) -> np.ndarray:
    return np.unique(np.array([word_hash(w, WORDS) for t in templates for w in t.text.split()], np.uint64))


def word_rarity(docs: DataFrame, templates: tuple[Template, ...]) -> dict[int, float]:
    """Inverse document frequency of every template word, by word hash.

    Only one number per template word reaches the driver.
    """
    vocabulary = _template_words(templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, total = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            offsets, data = text_bytes(batch.column(0))
            total += len(batch)
            for a, b in slices(offsets):
                hashes, first = hash_words(offsets[a:b + 1], data, WORDS)
                at, word = _known(hashes, vocabulary)
                doc = np.searchsorted(first, at, "right") - 1
                having += np.bincount(np.unique(doc * len(vocabulary) + word) % len(vocabulary),
                                      minlength=len(vocabulary))
        yield pa.record_batch([pa.array(range(-1, len(vocabulary)), pa.int32()),
                               pa.array([total, *having.tolist()], pa.int64())], names=["word", "n"])

    counts = dict(docs.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect())
    total = counts.get(-1, 0)
    return {int(h): math.log((total + 1) / (counts.get(i, 0) + 1)) for i, h in enumerate(vocabulary)}


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of vocabulary words among ``hashes``, and which word each is."""
    maybe = np.zeros(1 << 16, bool)
    maybe[vocabulary & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
    word = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
    real = vocabulary[word] == hashes[at]
    return at[real], word[real]


def _postings(templates: tuple[Template, ...], rarity: dict[int, float]) -> list[_Posting]:
    result = []
    for t in templates:
        words, key = t.text.split(), t.key.split()
        begin = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        hashes = np.array([word_hash(w, WORDS) for w in words], np.uint64)
        # A key word must be an anchor, so no place with the key phrase is missed.
        rarest = lambda places: sorted(places, key=lambda i: (-rarity[int(hashes[i])], i))
        anchors = [*rarest(range(begin, begin + len(key)))[:1], *rarest(range(len(words)))[:ANCHORS - 1]]
        result.append(_Posting(t.label, t.name_only, hashes, slice(begin, begin + len(key)),
                               sorted(set(anchors))))
    return result


def _places(posting: _Posting, hashes: np.ndarray, first: np.ndarray, at: np.ndarray,
            word: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and starts where a template stands, and the share of its words found."""
    starts = np.unique(np.concatenate(
        [at[vocabulary[word] == posting.words[i]] - i for i in posting.anchors]))
    # The key phrase must lie inside one document; other words may be cut off.
    key = np.arange(posting.key.start, posting.key.stop)
    begin = starts + posting.key.start
    doc = np.searchsorted(first, np.maximum(begin, 0), "right") - 1
    inside = (begin >= 0) & (starts + posting.key.stop <= first[np.minimum(doc + 1, len(first) - 1)])
    starts, doc = starts[inside], doc[inside]
    exact = (hashes[starts[:, None] + key] == posting.words[key]).all(axis=1)
    starts, doc = starts[exact], doc[exact]
    places = starts[:, None] + np.arange(len(posting.words))
    within = (places >= first[doc][:, None]) & (places < first[doc + 1][:, None])
    same = within & (hashes[np.clip(places, 0, len(hashes) - 1)] == posting.words)
    share = same.mean(axis=1)
    enough = share >= (1 if posting.name_only else LEAST_SHARE)
    return doc[enough], starts[enough], share[enough]


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = NAMES + STATEMENTS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels, places and a confidence for every document.

    ``n_base`` counts the places where a licence name stands, ``first_word`` and
    ``last_word`` are the smallest and largest start of one (words from 0, null
    without any). ``score`` is 0 without a licence, ``NAME_SCORE`` with a bare
    name, and the share of its words found for a statement. Null and empty
    texts have no words and no labels; repeated rows each get a row; an empty
    table gives none. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    postings = _postings(templates, word_rarity(texts.select("text"), templates))
    vocabulary = _template_words(templates)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column(1))
            for a, b in slices(offsets):
                yield _labelled(batch.column(0)[a:b], offsets[a:b + 1], data, postings, vocabulary)

    return texts.mapInArrow(find, FOUND)


def _labelled(ids: pa.Array, offsets: np.ndarray, data: np.ndarray, postings: list[_Posting],
              vocabulary: np.ndarray) -> pa.RecordBatch:
    n = len(ids)
    hashes, first = hash_words(offsets, data, WORDS)
    at, word = _known(hashes, vocabulary)
    count, score = np.zeros(n, np.int64), np.zeros(n)
    low, high = np.full(n, len(hashes) + 1), np.full(n, -1)
    names: dict[int, set[str]] = {}
    labels: dict[int, set[str]] = {}
    for posting in postings if len(at) else ():
        doc, start, share = _places(posting, hashes, first, at, word, vocabulary)
        for d in np.unique(doc).tolist():
            labels.setdefault(d, set()).add(posting.label)
            if posting.name_only:
                names.setdefault(d, set()).add(posting.label)
        if posting.name_only:
            share = np.full(len(doc), NAME_SCORE)
            count += np.bincount(doc, minlength=n)
            np.minimum.at(low, doc, start - first[doc])
            np.maximum.at(high, doc, start - first[doc])
        np.maximum.at(score, doc, share)
    joined = lambda found: pa.array([",".join(sorted(found.get(d, ()))) for d in range(n)], pa.string())
    return pa.record_batch([
        ids, pa.array(np.diff(first), pa.int64()), pa.array(count), pa.array(low, pa.int64(), mask=count == 0),
        pa.array(high, pa.int64(), mask=count == 0), joined(names), joined(labels), pa.array(score)],
        names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every text of the ``documents`` table."""
    return find_licences(read(spark, folder, "documents"))
