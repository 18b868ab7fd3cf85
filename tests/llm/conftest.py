"""A small made-up table of awkward documents, shared by the corpus tests."""

import pytest

KIND = ("doc_id long, text string, lang string, source string, n_chars int, "
        "kept boolean, shard int, word string, n long, id long, doc string, row int")

WORDS = ("the quick brown fox jumps over a lazy dog while seven old wizards quietly mix bright "
         "potions under pale moonlight near forgotten castle walls and winding silver rivers").split()
PASSAGE = " ".join(WORDS)


def awkward_texts():
    """Texts invented for the tests: null, empty, blank, tied, repeated, very
    long, and some that differ in a word or in white space only."""
    edited = WORDS.copy()
    edited[-1] = "streams"
    return [None, "", "  \n\t ", "one", "one two three", PASSAGE, PASSAGE, PASSAGE.replace(" ", "  \n"),
            " ".join(edited), PASSAGE.upper() + "!", "$$$ ### |||", "line\nline\n\nline again", "'s don't we'll I'M ''re",
            "é" * 700, "a" * 9000, "x y " * 9000, "Größe 123 456 — naïve café 日本語 😀 end ",
            "<|endoftext|>tail<|startoftext|> <|ENDOFTEXT|>", "word, word. word; word", "\x1c\x85 odd  spaces "]


@pytest.fixture(scope="session")
def awkward(spark):
    """Every text with nulls in other columns, and columns whose names the
    operators also use."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "b"][i % 4], None, False, 99, "w", -1, 7, "d", 3)
            for i, t in enumerate(awkward_texts())]
    return spark.createDataFrame(rows, KIND).repartition(3)


@pytest.fixture(scope="session")
def repeated(spark, awkward):
    """The awkward rows twice, and rows without a doc_id."""
    lost = spark.createDataFrame([(None, t, *[None] * 10) for t in (None, "one", PASSAGE)], KIND)
    return awkward.unionByName(awkward).unionByName(lost)


@pytest.fixture(scope="session")
def empty(awkward):
    return awkward.limit(0)
