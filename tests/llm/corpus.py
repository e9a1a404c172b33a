"""Test helpers for the supplied corpus, plus synthetic texts for cases it does not cover."""

import os
import random
import re
from functools import cache, cached_property
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import Dataset, create_df

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")

# Synthetic texts with whitespace, punctuation, combining marks and scripts that can break splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  2 o'clock,\xa0 Zoë!\n\n　 ΟΔΥΣΣΕΥΣ İß ",
    "\x00\x1f 世界。😀 <|endoftext|> a.b,c;;d 'll' #*$%&|<>  end\n",
]

# Names that the operators use for their intermediate columns.
_CLASHING_COLUMNS = "key found record row count line site shingles measures packer votes _their_key".split()


class Corpus(Dataset):
    @cached_property
    def _duckdb(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in ("documents", "pages", "labels", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'")
        return connection


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(text: str | None, name: str = TOKENIZER_FILES[0]) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic prose with a compression ratio close to that of real prose."""
    rng = random.Random(seed)
    syllables = "ba del fi gor hu ka lim mo nes pra qui ros ta ul ven wi".split()
    stop_words = "the of and to in is that it".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.3 else word for word in words
    )


def documents(
    spark: SparkSession, texts: list[str | None], source: str = "web"
) -> DataFrame:
    rows = [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    return create_df(spark, "doc_id bigint, text string, source string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*_CLASHING_COLUMNS, "odd.name")}
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_clashing_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in (*_CLASHING_COLUMNS, "odd.name")} == {
        "mine"
    }
