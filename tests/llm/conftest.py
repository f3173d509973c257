import pytest

from tests.conftest import spark  # the session that all tests share

__all__ = ["spark"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null and empty texts, a null id, a repeated row, copies, near copies and a clashing column."""
    base = " ".join(f"w{i}" for i in range(120))
    near = base.replace("w60 ", "changed ")
    rows = [(1, base, "a"), (2, base.upper(), "b"), (3, near, "c"), (4, None, "d"), (5, "", "e"), (None, "alone here", "f"),
            (6, "short", "g"), (6, "short", "g"), (7, " ".join(f"v{i}" for i in range(200)), "h"),
            (8, "start of its own " + " ".join(f"v{i}" for i in range(100, 170)) + " and an end", "i")]
    return spark.createDataFrame(rows, "doc_id long, text string, row_tag string")
