import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(folder) -> list[dict]:
    """Return the rows of the ``documents`` table, sorted by ID."""
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def labels(folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vectors(folder) -> list[tuple]:
    """Return ``(vec_id, embedding, label)`` tuples from the ``embeddings`` table, sorted by ID."""
    rows = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id").to_pylist()
    return [(row["vec_id"], row["embedding"], row["label"]) for row in rows]
