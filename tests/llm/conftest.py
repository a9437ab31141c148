import pyarrow.parquet as pq
import pytest

from lotlens.llm.corpus import SCHEMAS


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts (numbered from 0) or ``(doc_id, text, source)`` tuples."""

    def build_documents(entries):
        rows = [
            entry if isinstance(entry, tuple) else (i, entry, "web")
            for i, entry in enumerate(entries)
        ]
        full_rows = [
            (doc_id, text, None, source, text and len(text) or None)
            for doc_id, text, source in rows
        ]
        return spark.createDataFrame(full_rows, SCHEMAS["documents"])

    return build_documents


@pytest.fixture(scope="session")
def sample(small):
    """Return a function that reads a table from the small dataset as a list of dictionaries."""
    return lambda name: pq.read_table(f"{small}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample):
    return {row["doc_id"]: row["text"] for row in sample("documents")}
