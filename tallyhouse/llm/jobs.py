"""Jobs that apply the operators to the tables in a corpus directory.

Each table is a Parquet file or directory:

- documents: doc_id, text, lang, source, n_chars
- pages: page_id, url, html
- labels: doc_id, toxic
- embeddings: vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import language, mixing, packing, quality, top_k, toxicity
from tallyhouse.llm.html_text import extract_text
from tallyhouse.llm.jaccard import find_similar_components
from tallyhouse.llm.line_dedup import drop_boilerplate
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.lineage import materialize

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_and_split(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using bands fitted to the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = materialize(quality.compute_metrics(docs).drop("text"))
    return quality.apply_quality_rules(metrics, quality.fit_bands(metrics)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "n_bytes", "compression_ratio"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document. Each row has a page_id or a doc_id.

    The text model is trained on the documents' labels. Documents have no markup or URL, so they are
    classified by text and source, which exposes incorrect labels.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        "html",
        language.extract_host("url").alias("host"),
        language.extract_declared_language("html").alias("declared"),
    )
    doc_texts = docs.select("doc_id", "text", F.col("source").alias("host"))
    texts = union_all([extract_text(pages).drop("html"), doc_texts])
    texts = texts.select("page_id", "doc_id", "host", "declared", "text")
    return language.identify_language(texts, language.train(docs))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are common within each document's source, and count the removed lines."""
    cleaned = drop_boilerplate(read_table(spark, data_dir, "documents"))
    n_dropped_lines = F.size("dropped_lines").alias("n_dropped_lines")
    return cleaned.select("doc_id", "source", "text", "n_lines", n_dropped_lines)


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_similar_components(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix using ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), F.col("size")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    nearest_example = F.get("evidence", 0)
    return toxicity.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        nearest_example["doc_id"].alias("nearest_example"),
        nearest_example["cosine"].alias("nearest_cosine"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by dot product for each vector whose id is divisible by 50."""
    vectors = top_k.quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors.filter("id % 50 = 0"), vectors, k=5)
