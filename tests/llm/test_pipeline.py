from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.jobs import read_table
from tallyhouse.plans.lineage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    generate_prose,
    collect_records,
    encode_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark):
    bodies = [generate_prose(seed, 150) for seed in range(40)]
    texts = [f"Subscribe today\n{body}" for body in bodies]
    texts += ["spam " * 99, None, bodies[3], f"{bodies[4]} with a new ending"]
    rows = [
        (n, text, "en", f"site{n % 2}", len(text or "")) for n, text in enumerate(texts)
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(collect_records(docs))
    filtered, stripped, deduplicated, mixed, packed = stage_outputs

    assert sorted(row["doc_id"] for row in filtered) == [*range(40), 42, 43]
    assert {row["text"] for row in stripped} == {*bodies, texts[43]}
    assert all(row["n_chars"] == len(row["text"]) for row in stripped)
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(40))
    assert Counter(row["source"] for row in mixed) == {"site0": 29, "site1": 11}
    lengths = Counter(
        (row["doc_id"], len(encode_text(row["text"])) + 1) for row in mixed
    )
    assert Counter((row["doc_id"], row["length"]) for row in packed) == lengths
    assert len({(row["doc_id"], row["sequence_id"]) for row in packed}) == len(packed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_for_edge_case_rows(spark, name, stage):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50), generate_prose(2, 5000)]
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)]
    docs = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows * 2))
    docs = docs.withColumns(
        {column: F.lit("mine") for column in ("kept", "n_lines", "size", "copies")}
    )
    result = stage(spark, docs, "unused")
    assert result.dtypes == docs.dtypes, name
    assert_clashing_columns_preserved(collect_records(result))


def test_pipeline_packs_corpus_into_nearly_full_sequences(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus.path)
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    max_length, mean_length = sequences.agg(F.max("length"), F.avg("length")).first()
    assert max_length == 4096 and mean_length > 4000


def test_empty_input(spark, corpus, tmp_path):
    empty_df = read_table(spark, corpus.path, "documents").limit(0)
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
