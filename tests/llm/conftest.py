import os

import pytest


@pytest.fixture(scope="session")
def folder():
    """The small tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: nulls, blanks, repeats, accents, very long words."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one two three"), (5, "one  two\nthree"), (6, "onetwothree"),
            (7, "é" * 50), (8, "word " * 3000), (9, "x" * 9000), (10, "don't  stop\n\n it's 42 !!  "),
            (11, "MIT License and the apache license"), (12, "one two three"), (13, "a b\x1cc ​ 漢字 🙂")]


@pytest.fixture()
def documents(spark, odd_texts):
    """The odd texts with extra columns whose names clash with those used inside."""
    rows = [(i, t, i, "x") for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, digest long, start string")
