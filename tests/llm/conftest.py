import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(params=["spark", "large_scale"])
def any_scale(request):
    """Run the test with a session that broadcasts small tables and with one that forces large-scale query plans."""
    return request.getfixturevalue(request.param)
