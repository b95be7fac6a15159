"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the
named job that applies it to the tables of a folder:

  byte_bpe    byte-level BPE encoding of long texts in parallel chunks, and decoding
  exact       exact de-duplication against a minimal perfect hash of known digests
  near        near-duplicate classes from weighted MinHash sketches, verified exactly
  licences    licence labels from a positional index of rare licence words
  packing     fixed-length training sequences filled with lexical neighbours
  quality     hashed n-gram logistic regression for text quality
  neighbours  nearest vectors by collision counting over sorted projections
  token_files entropy-coded token files with checkpoints and checksums
  dialogues   one rendering of a conversation per speaker, with training masks
  repeats     removal of repeated byte strings across documents
  collocations phrases of words that stand together, from a graph of word runs
  prefix_tree the tree of openings that conversations share, from bitmaps
  private_data personal data from patterns and a skip-chain random field

``columns`` and ``tokens`` hold helpers they share.
"""
