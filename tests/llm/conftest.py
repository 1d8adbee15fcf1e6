import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from stockloom.llm.tokens import read_tokenizer
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, EDGE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])
