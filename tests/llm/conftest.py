import pytest

#: Rows made up for the tests: copies, a null, an empty text, one word, a clash of column names.
WORDS = [f"word{k}" for k in range(400)]


def passage(start: int, n: int) -> str:
    return " ".join(WORDS[start:start + n])


@pytest.fixture(scope="session")
def odd_rows(spark):
    base = passage(0, 60)
    rows = [
        (1, base), (2, base), (2, base), (3, base.upper().replace("WORD59", "other")), (4, None), (5, ""), (6, "one"),
        (7, "one"), (8, passage(100, 4)), (9, f"{passage(200, 50)}\n{passage(300, 30)}"),
        (10, f"start\n{passage(300, 30)}"), (None, passage(350, 30)), (11, passage(120, 70) * 300),
    ]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, unit string, n_words int")
