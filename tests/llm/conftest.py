import pytest
from pyspark.sql import SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark: SparkSession):
    """Build a documents table from (doc_id, text) pairs."""

    def build(rows, extra=""):
        full = [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENT_SCHEMA)

    return build
