"""Turn raw documents into packed training sequences using the ``tallyhouse.llm`` operators.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Every stage takes (spark, docs, sf_dir). All but the last preserve the columns of ``docs``,
including extra columns of any name or type. Texts are never truncated, and empty input produces
empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import jaccard, line_dedup, mixing, packing, quality
from tallyhouse.llm.frames import WORD_PATTERN, workspace
from tallyhouse.llm.jobs import SOURCE_WEIGHTS, read_table
from tallyhouse.plans.lineage import materialize
from tallyhouse.session import get_session


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out repetitive, padded, incompressible and too-short (including null/empty) texts."""
    return quality.filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source, and drop documents left without words.

    ``n_chars`` is recomputed for modified texts. All other rows, including those with null or
    empty text, pass through unchanged.
    """
    passthrough_cols = F.struct("*").dropFields("text").alias("row")
    cleaned = line_dedup.drop_boilerplate(
        docs.select("text", "source", passthrough_cols)
    )
    is_modified = F.size("dropped_lines") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered = cleaned.filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest doc_id per cluster.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8.
    Rows with no words or a null doc_id are never clustered and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0 to 3 times so that each source's share of words matches its weight.

    A null source is ordered last, and a null text counts as zero words.
    """
    return mixing.mix_corpus(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicate and empty ones, and pack into 4,096-token sequences.

    Upsampled copies of a document are placed in different sequences. Returns one row per piece;
    use ``packing.assemble_sequences`` to combine them into one row per sequence.
    """
    pieces = packing.tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(pieces, copies_apart=mixing.MAX_REPEATS)


STAGES = [
    ("quality_rules", reject_junk),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as persist_result:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        _, final_stage = STAGES[-1]
        return persist_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    corpus_dir, output_dir = sys.argv[1:]
    packing.assemble_sequences(run(get_session(), corpus_dir)).write.parquet(output_dir)
