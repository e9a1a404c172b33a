import base64
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.quality import (
    CompressionBands,
    fit_bands,
    apply_quality_rules,
    filter_by_quality,
    compute_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    collect_records,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, rows_of

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def generate_encoded_noise(seed: int, num_words: int) -> str:
    """Generate space-separated words of base64-encoded random bytes."""
    rng = random.Random(seed)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(num_words)
    )


def generate_templated_text(count: int) -> str:
    """Generate repetitive synthetic text that contains no repeated word 5-gram."""
    return " ".join(
        f"unmistakably repetitive boilerplate {number}" for number in range(count)
    )


def test_keeps_clean_and_rejects_low_quality_corpus_documents(spark, corpus):
    verdicts = {
        row["doc_id"]: row
        for row in collect_records(jobs.quality_verdicts(spark, corpus.path))
    }
    for row in corpus.rows("documents"):
        assert tuple(
            map(verdicts[row["doc_id"]].get, BASE_STAT_COLUMNS)
        ) == compute_base_statistics(row["text"])
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.values())
    kept_by_label = {0: [], 1: []}
    for label in corpus.rows("labels"):
        if not verdicts[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(verdicts[label["doc_id"]]["kept"])
    assert sum(kept_by_label[1]) >= 0.99 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) <= 0.25 * len(kept_by_label[0])


def test_statistics_for_edge_case_long_and_duplicate_rows(spark):
    at_threshold = "a b c d e " + generate_prose(1, 40) + " a b c d e"
    lines = "one\n \none\n \none \none\r\n\ntwo\none"
    texts = [
        *EDGE_CASE_TEXTS,
        at_threshold,
        at_threshold[2:],
        lines,
        "a " * 5,
        "a " * 6,
        generate_prose(2, 400_000),
    ]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "kept", F.lit("stale")
    )
    rows = collect_records(
        apply_quality_rules(compute_metrics(docs.union(docs))).drop("text")
    )
    expected = 2 * [(n, *compute_base_statistics(text)) for n, text in enumerate(texts)]
    assert sorted(
        (row["doc_id"], *map(row.get, BASE_STAT_COLUMNS)) for row in rows
    ) == sorted(expected)
    assert_clashing_columns_preserved(rows)


def test_reports_rejection_reason_for_each_quality_issue(spark):
    cases = {
        generate_prose(1, 12): None,
        generate_prose(2, 3000): None,
        "too few words": "too_short",
        generate_prose(3, 20) * 3: "repeated_phrases",
        generate_templated_text(200): "repetitive",
        generate_encoded_noise(1, 100): "incompressible",
        generate_templated_text(200) + generate_encoded_noise(2, 200): "mixed_chunks",
    }
    docs = with_clashing_columns(documents(spark, list(cases)))
    assert_rows(
        apply_quality_rules(compute_metrics(docs)).select("text", "reason"),
        cases.items(),
    )
    assert_rows(filter_by_quality(docs), rows_of(docs.filter("doc_id < 2")))


def test_fitted_bands_are_narrower_than_defaults_and_robust_to_near_duplicates(spark):
    clean = [generate_prose(seed, 500) for seed in range(200)]
    padded = " unmistakably repetitive ".join(
        generate_prose(seed, 8) for seed in range(900, 940)
    )
    docs = documents(spark, [*clean, *(f"{padded} copy{n}" for n in range(400))])
    assert filter_by_quality(docs, CompressionBands()).count() == 600
    assert_rows(filter_by_quality(docs).select("doc_id"), [(n,) for n in range(200)])


def test_distinguishes_padding_from_punctuation(spark):
    def generate_punctuated_prose(seed):
        rng = random.Random(seed)
        marks = [*[""] * 30, *",,,...;:?!"]
        return " ".join(
            word + rng.choice(marks) for word in split_words(generate_prose(seed, 200))
        )

    # Synthetic navigation menus and exclamation spam, in the same length bucket as the prose.
    padded = [
        mark.join(split_words(generate_punctuated_prose(900)))
        for mark in (" | ", "!! ", " > ")
    ]
    short = f"{generate_prose(1, 15)}\n{'-' * 40}\n{generate_prose(2, 5)}"
    metrics_df = compute_metrics(
        documents(spark, [*padded, short, *map(generate_punctuated_prose, range(200))])
    )
    floor_only_bands = CompressionBands(floors=fit_bands(metrics_df).floors)
    rejected_df = apply_quality_rules(metrics_df, floor_only_bands).filter("NOT kept")
    assert_rows(
        rejected_df.select("doc_id", "reason"), [(n, "padded") for n in range(3)]
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    # Simulate corrupt input: 0xFF is never valid in UTF-8.
    docs = spark.sql("SELECT CAST(X'6120FF62' AS string) AS text")
    assert_rows(compute_metrics(docs).select("n_words", "word_chars"), [(2, 3)])


def test_empty_input(spark):
    metrics_df = compute_metrics(documents(spark, []))
    assert fit_bands(metrics_df) == CompressionBands()
    assert_rows(apply_quality_rules(metrics_df), [])
