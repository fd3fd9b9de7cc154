"""The junk and toxic text in these tests is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from streamhealth.frames import create_metadata_df
from streamhealth.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, generate_text

ITEM_TEXT = generate_text("item", 30)
JUNK = range(0, 40)
TOXIC = range(40, 80)
CLEAN = range(80, 300)


def write_tables(spark, data_dir, rows):
    labels = [(i, int(i not in JUNK), int(i in TOXIC)) for i in range(300) if i % 4]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_metadata_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_metadata_df(
            spark, [(1, ITEM_TEXT), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_takes_effect_and_retains_clean_documents(spark, tmp_path):
    texts = {i: generate_text(i, 60 + i) for i in range(300)}
    texts |= {i: texts[i].replace(" ", "### ") for i in JUNK}
    texts |= {i: texts[i] + " nitwit" for i in TOXIC}
    texts |= {
        300: texts[100],
        301: texts[101] + " and more",
        302: f"{generate_text(302, 90)} {ITEM_TEXT}",
    }
    rows = [(i, text, "en", f"s{i % 3}") for i, text in texts.items()]
    data_dir = write_tables(spark, tmp_path, rows + edge_case_rows())
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.collect() if row.doc_id in texts
        )
    assert ids_by_stage["quality_classifier"] == Counter([*CLEAN, 300, 301, 302])
    assert ids_by_stage["near_dedup"] == Counter([*CLEAN, 302])
    assert ids_by_stage["decontamination"] == Counter(CLEAN)
    assert (
        set(ids_by_stage["mixing"]) <= set(CLEAN)
        and max(ids_by_stage["mixing"].values()) == 2
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs_df.select("shard", "slot").distinct().count() == docs_df.count()


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_full_pipeline_handles_edge_case_tables(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect()
    assert {row[:4] for row in result} <= set(rows) and bool(result) == bool(rows)
