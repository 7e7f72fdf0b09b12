import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Builds a documents table with extra columns whose names operators also use."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "made-up", 7, "x", "y") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, id string, row string",
        )

    return build
