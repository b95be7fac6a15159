"""From raw documents to packed training sequences, in five stages.

  quality    drops documents that the quality classifier rejects
  exact      keeps one of each group of equal texts
  near       keeps one of each near-duplicate class
  repeats    cuts out byte strings that occurred earlier in the corpus
  packing    fills training sequences with related documents

Each stage is a function of (spark, docs, folder), where ``docs`` is what the stage
before kept and ``folder`` holds the tables. All but the last return the columns of
``documents``. ``run`` writes the result of each stage to the shared folder, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import exact, near, packing, quality, repeats
from tributary.llm.columns import read, saved
from tributary.llm.tokens import tokenizer_file


# The column by which stages tell rows apart.
ROW = "row_key"


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, in the order of ``doc_id``.

    Ids serve as they are unless some are null or repeated; then all rows are
    numbered once, in a written table.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    # The second sort column spreads rows with one id, or none, over tasks.
    ordered = docs.withColumn(ROW, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), ROW)
    return saved(ordered.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay; ``decisions`` names them by their key."""
    kept = decisions.where("kept").select(F.col("doc_id").alias(ROW))
    return docs.join(kept, ROW, "left_semi").drop(ROW)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = quality.fit(quality.labelled_texts(docs, read(spark, folder, "labels")))
    return quality.keep_good(docs, model)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that differ in white space at most."""
    docs = _with_keys(docs)
    return _keep(docs, exact.exact_duplicates(docs, id_col=ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    docs = _with_keys(docs)
    return _keep(docs, near.near_duplicates(docs, id_col=ROW))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without strings that occurred earlier; documents with nothing left go."""
    others = tuple(c for c in docs.columns if c != "text")
    cut = repeats.remove_repeats(_with_keys(docs), id_col=ROW, whole_characters=True, carry=others)
    text = F.col("kept").cast("string")
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return (cut.where("n_removed = 0 OR length(kept) > 0")
            .select([columns.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns]))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens, as pieces of documents with their token ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", drop_poor_texts),
    ("exact", drop_equal_texts),
    ("near", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
