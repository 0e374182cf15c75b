import pytest

import corpus_pipeline
from edgeloom.scratch import materialize
from tests.helpers import bag
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(30, 500)
CLEAN_ROWS = [
    (doc_id, generate_text(400, doc_id), "north", f"source {doc_id % 3}")
    for doc_id in range(40)
]
# The password is a dummy test value.
ROW_WITH_SECRET = (50, f"{generate_text(400, 50)} password=made-up-1 ka", "north", None)
EDGE_CASE_ROWS = [
    (51, generate_text(60_000, 51), None, None),
    (None, generate_text(400, 52), "north", "source 0"),
]
UNKNOWN_LANGUAGE_ROWS = [
    (60, None, "north", None),
    (61, "", None, None),
    (62, generate_text(400, 62, "west"), None, None),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (70, CLEAN_ROWS[1][1].upper(), "north", None),
    (71, f"{CLEAN_ROWS[2][1]} ka", "north", None),
]
CONTAMINATED_ROWS = [
    (80, f"{generate_text(400, 80)} {BENCHMARK_ITEM}", "north", "source 1")
]
ROWS = [
    *CLEAN_ROWS,
    ROW_WITH_SECRET,
    *EDGE_CASE_ROWS,
    *UNKNOWN_LANGUAGE_ROWS,
    *DUPLICATE_ROWS,
    *CONTAMINATED_ROWS,
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_changes_only_expected_rows(spark, folder):
    stage_dfs = [with_conflicting_columns(documents(spark, ROWS))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    doc_ids = [bag(df.select("doc_id")) for df in stage_dfs]
    for stage, dropped_rows in enumerate(
        [UNKNOWN_LANGUAGE_ROWS, DUPLICATE_ROWS, CONTAMINATED_ROWS, []]
    ):
        assert doc_ids[stage] - doc_ids[stage + 1] == bag(
            row[:1] for row in dropped_rows
        )
    redacted_text = f"{generate_text(400, 50)} [REDACTED] ka"
    changed_rows = bag(stage_dfs[4]) - bag(stage_dfs[3])
    assert [row[:5] for row in changed_rows] == [
        (50, redacted_text, "north", None, len(redacted_text))
    ]
    assert (
        set()
        < set(bag(stage_dfs[5].drop("copy_no", "shuffle_key")))
        < set(bag(stage_dfs[4]))
    )


@pytest.mark.parametrize("rows", [[], CLEAN_ROWS + CONTAMINATED_ROWS])
def test_run_outputs_only_clean_documents(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    output_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert output_ids <= {row[0] for row in CLEAN_ROWS} and bool(output_ids) == bool(
        rows
    )
