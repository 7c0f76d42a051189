"""Small tables of made-up documents."""

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def corpus(spark):
    def make(texts):
        rows = [(i, x, "en", "s", 0) for i, x in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return make
