"""Tests for a large keyed load with duplicate document keys. The data is synthetic."""

from edgeloom.operators.documents import build_unique_keyed_documents
from edgeloom.plans.load import load_keyed_graph, read_graph
from tests.helpers import bag, build_numbered_graph, shuffled_bytes


def test_documents_are_deduplicated_and_partitioned_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("edgeloom.operators.keyed.HOT_KEY_ROWS", 100, raising=False)
    persons_df, relations_df = build_numbered_graph(
        spark, 2_000, *(f"hash(id, {salt})" for salt in range(10))
    ).to_tables()
    table_paths = f"{tmp_path}/persons", f"{tmp_path}/relations"
    persons_df.union(persons_df.selectExpr("'7'", "'Seven'", "id")).write.parquet(
        table_paths[0]
    )
    relations_df.union(
        persons_df.selectExpr("'7'", "if(id < 1000, '8', 'nobody')", "NULL")
    ).write.parquet(table_paths[1])
    with shuffled_bytes(spark) as get_shuffle_bytes:
        expected = build_unique_keyed_documents(
            read_graph(spark, *table_paths), "name"
        ).collect()
        baseline_bytes = get_shuffle_bytes()

    with shuffled_bytes(spark) as get_shuffle_bytes:
        result = load_keyed_graph(
            spark, *table_paths, f"{tmp_path}/collection", f"{tmp_path}/reports"
        )
        assert get_shuffle_bytes() < baseline_bytes
    stored_df = result.collection.read()
    documents = [row for row in expected if row.dangling is None]
    assert bag(stored_df) == bag(
        [row[name] for name in stored_df.columns] for row in documents
    )
    assert bag(result.shared_keys) == bag(
        (r.name, r.id, r.candidates - 1) for r in documents if r.candidates > 1
    )
    assert bag(result.dangling_edges) == bag([("7", "nobody", None, 1_000)])
