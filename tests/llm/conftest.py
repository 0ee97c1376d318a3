import uuid

import pytest

from sitepulse.session import new_workspace, ship_package


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    """Python workers must be able to import the package."""
    ship_package(spark)


@pytest.fixture
def workspace(spark) -> str:
    return new_workspace(spark, f"test-{uuid.uuid4().hex}")


@pytest.fixture
def documents(spark):
    """Build documents from texts, or from (id, text) pairs, with columns that operators must ignore."""

    def build(rows):
        pairs = [row if isinstance(row, tuple) else (number, row) for number, row in enumerate(rows)]
        return spark.createDataFrame(
            [(i, text, "en", "x", 7, "clash", 3) for i, text in pairs],
            "doc_id long, text string, lang string, source string, n_chars long, value string, task int",
        )

    return build
