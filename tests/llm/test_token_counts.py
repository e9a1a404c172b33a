import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.token_counts import LEAF_CHARS, apply_edits, count_tokens
from tallyhouse.llm.tokenizer import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_FILES,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    collect_records,
    encode_text,
    get_tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df

EDITS_SCHEMA = (
    "doc_id bigint, edits array<struct<start int, end int, replacement string>>"
)

FRAGMENTS = [
    *" \n\t\xa0 \x85\x1c.,!'<|0aZéΣİ世😀́",
    "'s",
    "'re",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_segmented_encoding_matches_full_text_encoding(name):
    encoder = Encoder(read_tokenizer(get_tokenizer_path(name)))
    texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(texts, min_size=1, max_size=4))
    def check(batch):
        for text, ids in zip(batch, encoder.encode(pa.array(batch)).to_pylist()):
            assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == encode_text(
                text, name
            )

    check()


def test_rejects_tokenizer_incompatible_with_segmented_encoding(tmp_path):
    definition = json.loads(Path(get_tokenizer_path(TOKENIZER_FILES[1])).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (file := tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="pre-tokens"):
        read_tokenizer(str(file))


def test_counts_tokens_for_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 3000, generate_prose(1, 30_000)]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "n_tokens", F.lit("stale")
    )
    rows = collect_records(count_tokens(docs.union(docs)))
    expected = [len(encode_text(text)) for text in texts]
    assert sorted((row["doc_id"], row["n_tokens"]) for row in rows) == sorted(
        2 * list(enumerate(expected))
    )
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_stay_exact_over_many_edits(spark, name):
    rng = random.Random(3)
    path = get_tokenizer_path(name)
    noise = ["".join(rng.choices(FRAGMENTS, k=900)) for _ in range(20)]
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            *noise,
            *(generate_prose(n, 40 * n) for n in range(20)),
        )
    ]
    counts_df = count_tokens(documents(spark, texts), path)
    for _ in range(3):
        batch = []
        for doc_id, text in enumerate(texts):
            near_leaf_boundaries = [
                min(LEAF_CHARS * n + rng.randrange(9), len(text)) for n in range(4)
            ]
            offsets = sorted(
                rng.choices([*near_leaf_boundaries, rng.randint(0, len(text))], k=6)
            )
            replacements = rng.choices(
                ["", *FRAGMENTS, generate_prose(doc_id, 700)], k=3
            )
            edits = list(zip(offsets[::2], offsets[1::2], replacements))
            for start, end, replacement in reversed(edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
            batch.append((doc_id, edits))
        edited_df = apply_edits(
            counts_df.join(create_df(spark, EDITS_SCHEMA, batch), "doc_id"),
            "edits",
            path,
        )
        counts_df = spark.createDataFrame(edited_df.drop("edits").toArrow())
        expected = [
            (n, text, len(encode_text(text, name))) for n, text in enumerate(texts)
        ]
        assert_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_reencodes_only_nearby_text(spark):
    text = generate_prose(2, 20_000)
    edits_df = create_df(spark, EDITS_SCHEMA, [(0, [(50_000, 50_003, "new")])])
    (row,) = collect_records(
        apply_edits(count_tokens(documents(spark, [text])).join(edits_df, "doc_id"))
    )
    assert row["n_tokens"] == len(encode_text(text[:50_000] + "new" + text[50_003:]))
    assert 0 < row["reencoded_chars"] < 3 * LEAF_CHARS


def test_handles_null_overlapping_and_out_of_range_edits(spark):
    cases = [
        (None, "abcdef"),
        ([None, (None, 2, "x")], "abcdef"),
        ([(2, None, "x"), (2, 2, "y"), (4, 5, None)], "abxycdf"),
        ([(3, 99, "z"), (-5, 4, "w")], "wz"),
    ]
    edits_df = create_df(
        spark, EDITS_SCHEMA, [(n, edits) for n, (edits, _) in enumerate(cases)]
    )
    counts_df = count_tokens(documents(spark, ["abcdef"] * len(cases))).join(
        edits_df, "doc_id"
    )
    expected = [(n, text, len(encode_text(text))) for n, (_, text) in enumerate(cases)]
    null_tree_df = counts_df.withColumn(
        "token_tree", F.when(F.lit(False), F.col("token_tree"))
    )
    for df in (counts_df, null_tree_df):
        assert_rows(apply_edits(df).select("doc_id", "text", "n_tokens"), expected)


def test_empty_input(spark):
    counts_df = count_tokens(documents(spark, [])).join(
        create_df(spark, EDITS_SCHEMA, []), "doc_id"
    )
    assert_rows(apply_edits(counts_df), [])
