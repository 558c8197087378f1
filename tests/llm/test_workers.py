import pyarrow as pa

from orderlens.llm.workers import map_batches, returning_memory
from tests.llm.support import create_documents_df
from tests.support import assert_rows


def test_map_batches_uses_system_memory_pool_for_arrow(spark):
    texts_df = create_documents_df(spark, [(1, "some text")]).select("text")
    pools_df = map_batches(
        texts_df, lambda batch: [[pa.default_memory_pool().backend_name]], "pool string"
    )
    assert_rows(pools_df, [("system",)])


def test_memory_release_preserves_results_and_restores_default_pool():
    original_backend = pa.default_memory_pool().backend_name
    with returning_memory():
        result = pa.array(range(100_000))
    assert (
        result.to_pylist() == list(range(100_000))
        and pa.default_memory_pool().backend_name == original_backend
    )
