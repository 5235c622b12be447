import pytest

SHARED = "one common passage of well over twenty words that several of the made up documents of these tests hold in the very same order again and again"


@pytest.fixture(scope="session")
def docs(spark):
    """Invented documents: copies, near copies, shared passages, odd and missing texts, a repeated row."""
    words = [f"w{i}" for i in range(120)]
    long = " ".join(words)
    near = " ".join([*words[:60], "changed", *words[61:]])
    rows = [
        (1, long, "en"), (2, long, "en"), (3, near, "en"), (4, f"Start here. {SHARED} and then it ends", "en"),
        (5, f"{SHARED}\nAnother line of its own with enough words\n{SHARED}", "en"), (5, f"{SHARED}\nAnother line of its own with enough words\n{SHARED}", "en"),
        (6, "", "en"), (7, None, "en"), (8, " \n\t ", None), (9, "too short", "en"), (10, "TOO short", "de"),
        (None, f"no id {SHARED}", None), (11, "été à la plage 😀 " * 12, "fr"), (12, "!!! ??? ...", "fr"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
