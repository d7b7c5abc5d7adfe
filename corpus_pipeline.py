"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are written as Parquet to shared storage and read back, so executor loss only recomputes
tasks in the current stage. All stages except the last preserve the input columns.

In every stage, extra columns pass through regardless of name or value, text is never truncated,
and empty input produces empty output. Identical rows are treated the same way, except in exact
deduplication, which keeps one copy. Null ids rank last when choosing which document to keep.
"""

from pyspark.sql import DataFrame, SparkSession

from reelfit.llm import bpe
from reelfit.llm.exact_dedup import drop_exact_duplicates
from reelfit.llm.jobs import MIX_CONFIG
from reelfit.llm.minhash import MinHashConfig
from reelfit.llm.mixing import mix_documents
from reelfit.llm.near_dedup import drop_near_duplicates
from reelfit.llm.quality_rules import drop_low_quality
from reelfit.llm.tables import read_table
from reelfit.llm.vocabulary import WORD_VOCABULARY, vocabulary_path
from reelfit.runtime.scratch import scratch_scope
from reelfit.sources.store import Store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including those with null or empty text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id. Null equals empty."""
    return drop_exact_duplicates(docs, keep="smallest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles).

    Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, MinHashConfig(min_percent=80, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting each row zero to three times.

    Null is treated as a separate source. Documents with no words are dropped.
    """
    return mix_documents(docs, MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``n_tokens``, ``token_ids`` and ``decoded``."""
    return bpe.encode(docs, vocabulary_path(WORD_VOCABULARY), read_back=True).drop(
        "text"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each output under its stage name."""
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
