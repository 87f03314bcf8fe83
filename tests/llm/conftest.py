"""Fixtures that write corpus tables to temporary directories."""

import pytest

from bidloom.llm.recipe import CORPUS_SCHEMAS
from bidloom.tables import get_table_path


@pytest.fixture(scope="session")
def corpus_with(spark, tmp_path_factory):
    """Return a factory that writes a corpus from rows by table name; omitted tables are empty."""

    def write_corpus(**tables: list[tuple]) -> str:
        folder = str(tmp_path_factory.mktemp("corpus"))
        for name, schema in CORPUS_SCHEMAS.items():
            df = spark.createDataFrame(tables.get(name, []), schema)
            df.write.parquet(get_table_path(folder, name))
        return folder

    return write_corpus


@pytest.fixture(scope="session")
def empty_corpus(corpus_with):
    return corpus_with()
