import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from millrace.llm.sentence_pieces import load_lattice
from millrace.session import session_setting
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import list_checkpoints, work_done

QUESTION = random_text(20, 100)
PASSAGE = random_text(60, 101)


def test_each_stage_processes_previous_stage_output(spark, table_dir, tmp_path):
    texts = {
        1: random_text(200, 1).upper(),
        2: random_text(200, 1),
        3: f"{random_text(200, 1)} more",
        4: f"{random_text(100, 2)} {PASSAGE}",
        5: f"{PASSAGE}\n{random_text(100, 3)}",
        6: f"{random_text(100, 4)} {QUESTION}",
        7: f"{random_text(500, 5)} {QUESTION}",
        8: f"{random_text(370, 6)} {QUESTION} {PASSAGE}",
        9: PASSAGE,
        10: None,
    }
    table_dir("benchmark", [{"item_id": 1, "text": QUESTION}])
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    token_rows = corpus_pipeline.run_pipeline(
        spark, table_dir("documents", rows), f"{tmp_path}/out"
    ).collect()

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}").toPandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    expected_doc_ids = [
        [2, 3, 4, 5, 6, 7, 8, 9],
        [2, 4, 5, 6, 7, 8, 9],
        [2, 4, 5, 6, 7, 8],
        [2, 4, 5, 7],
    ]
    assert [sorted(stage_pdf.doc_id) for stage_pdf in stage_outputs] == expected_doc_ids
    for stage_pdf in stage_outputs:
        assert list(stage_pdf) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert stage_pdf.n_chars.equals(stage_pdf.text.str.len())
    processor = SentencePieceProcessor(model_proto=load_lattice().model)
    decoded = {row.doc_id: processor.decode(row.token_ids) for row in token_rows}
    assert decoded == {2: texts[2], 4: texts[4], 5: random_text(100, 3), 7: texts[7]}


@pytest.mark.parametrize(
    ("name", "count"),
    list(zip(dict(corpus_pipeline.STAGES), [4, 5, 5, 6, 6], strict=True)),
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, table_dir, name, count):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = table_dir("benchmark", [{"item_id": None, "text": None}])
    rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (None, random_text(60, 1)),
        (4, random_text(30_000, 2)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows),
        "row",
        "kept",
        "component_id",
        "passages",
        "contaminated",
    )
    result_df = stage(spark, docs_df, data_dir)
    assert (
        result_df.count() == count
        and stage(spark, docs_df.limit(0), data_dir).count() == 0
    )
    assert name == "sentence_pieces" or (
        result_df.dtypes == docs_df.dtypes
        and set(result_df.collect()) <= set(docs_df.collect())
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.near_duplicates, corpus_pipeline.repeated_passages]
)
def test_stage_releases_intermediate_checkpoints_and_does_not_shuffle_unchanged_texts(
    spark, stage
):
    # The words are synthetic, and the last document is a duplicate of the first.
    text_expr = "concat_ws(' ', transform(sequence(1, 500), n -> conv(abs(hash(id % 200, n)), 10, 36))) AS text"
    docs_df = spark.range(
        201, numPartitions=spark.sparkContext.defaultParallelism + 1
    ).selectExpr("id AS doc_id", text_expr)
    checkpoints_before = list_checkpoints(spark)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = stage(spark, docs_df, "")
        assert len(list_checkpoints(spark) - checkpoints_before) == 1
        with work_done(spark) as metrics:
            result_rows = result_df.collect()
    assert (
        sorted(result_rows) == docs_df.collect()[:200] and metrics["shuffled"] < 50_000
    )
