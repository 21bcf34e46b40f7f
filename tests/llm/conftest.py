import pytest

# Made-up rows with what real corpora hold too: nulls, blanks, ties, repeats and columns named like results.
ODD_TEXTS = [None, "", "  \n\t ", "one", "word " * 400, "Ünï çödé 漢字 😀 text", "a\x00b \x0b c\r\nd", "same text here", "same text here"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, None if i % 3 else "web", "en", len(t or ""), 0.5, 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, n_chars long, score double, place int"
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
