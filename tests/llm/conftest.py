"""Rows that every corpus operator must take: nulls, empty and long texts, repeats, and clashing column names."""

import os

import pytest

#: Extra columns named like ones that operators add or use on the way.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, doc int, copy int, keep string, size int, range int, own int"
LONG = " ".join(f"word{i * 7919 % 5003} and" for i in range(60_000))


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text), 0.25, 1, 2, "k", 3, 4, 5


@pytest.fixture(scope="session")
def odd_rows():
    shared = "This line is shared by several documents."
    return [
        document(1, None, None, None), document(2, ""), document(3, " \t\n \r\n"), document(4, LONG), document(5, LONG + " end"),
        document(6, f"First.\n{shared}\nLast one of them."), document(7, f"Second.\n  {shared.upper()} \nAnother ending here."),
        document(8, f"{shared}\n{shared}"), document(9, "Ünïcödé – 文字 \x00   <|endoftext|> <|EndOfText|>"), document(9, "Ünïcödé – 文字 \x00   <|endoftext|> <|EndOfText|>"),
        document(10, "one"), document(11, "one"), document(12, "one two"), document(None, "no id"), document(None, None),
        document(-5, "negative id", None, "a\x00b"), document(12, "another text of the same id"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from pricelens.llm.tokens import tokenizer_file
    return tokenizer_file()
