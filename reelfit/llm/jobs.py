"""Jobs that apply each corpus operator to a full table with production settings.

The jobs report counts and digests where the operators return tokens, texts or spans, so that two
runs over a large corpus can be compared cheaply. Jobs that need intermediate tables run eagerly,
write their result to ``output_dir`` and clean up their scratch data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import bpe
from reelfit.llm.alignment import Aligner
from reelfit.llm.chat import pack_conversations, unpack_conversations
from reelfit.llm.columns import text_or_empty, word_count
from reelfit.llm.exact_dedup import mark_exact_duplicates
from reelfit.llm.minhash import MinHashConfig
from reelfit.llm.mixing import MixConfig, cyclic_weights, plan_mix
from reelfit.llm.near_dedup import mark_near_duplicates
from reelfit.llm.packing import (
    MAX_TOKENS,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from reelfit.llm.passage_dedup import drop_repeated_passages
from reelfit.llm.pii import detect_pii, fit_span_model
from reelfit.llm.pii_cues import learn_cues
from reelfit.llm.pii_examples import (
    generate_corpus_examples,
    generate_synthetic_examples,
)
from reelfit.llm.quality_classifier import fit_quality_model, score_quality
from reelfit.llm.quality_rules import evaluate_quality_rules
from reelfit.llm.search import Bm25, SignatureIndex
from reelfit.llm.tables import read_table
from reelfit.llm.url_filter import SiteRule, apply_url_rules
from reelfit.llm.vocabulary import (
    LOSSLESS_VOCABULARY,
    PIECE_VOCABULARY,
    WORD_VOCABULARY,
    vocabulary_path,
)
from reelfit.runtime.scratch import materialize, scratch_scope
from reelfit.sources.store import Store

MIX_CONFIG = MixConfig(cyclic_weights(5, 2, 1), share=1.0, max_copies=3)
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def tokenize_documents(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary_file = vocabulary_file or vocabulary_path(WORD_VOCABULARY)
    encoded = bpe.encode(
        _read_texts(spark, data_dir), vocabulary_file, packed=True, read_back=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    return evaluate_quality_rules(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_covered_words", "longest_repeat"),
    )


@scratch_scope()
def mix_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: MixConfig = MIX_CONFIG,
) -> DataFrame:
    """Compute the sampled word count per document, along with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    plan = plan_mix(sizes, recipe, size=F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )
    return Store(spark, output_dir).write("mix", plan)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each page's URL, with the matching site rule and blocklist pattern."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "glob")


def format_conversations(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Tokenize and pack all conversations for training, storing shared prefixes once."""
    vocabulary_file = vocabulary_file or vocabulary_path(LOSSLESS_VOCABULARY)
    return pack_conversations(
        read_table(spark, data_dir, "conversations"), vocabulary_file
    )


def compute_conversation_digests(
    turns: DataFrame, vocabulary_file: str | None = None
) -> DataFrame:
    """Pack and unpack conversations, then hash each one's turns and loss text."""
    vocabulary_file = vocabulary_file or vocabulary_path(LOSSLESS_VOCABULARY)
    unpacked = unpack_conversations(
        pack_conversations(turns, vocabulary_file), vocabulary_file
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    return unpacked.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    docs = _read_texts(spark, data_dir)
    examples = (
        generate_synthetic_examples(spark)
        if docs.isEmpty()
        else generate_corpus_examples(docs)
    )
    return detect_pii(docs, fit_span_model(examples, cues=learn_cues(docs))).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


@scratch_scope()
def dedup_passages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    cleaned = drop_repeated_passages(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(passages)) AS n_passages",
        "removed_bytes",
        "times_copied",
        "removed_bytes > 0 OR times_copied > 0 AS shares_passage",
        "passages",
        "text",
    )
    return Store(spark, output_dir).write("without_repeated_passages", cleaned)


@scratch_scope()
def find_near_copies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_percent: int = 85,
) -> DataFrame:
    """Group near-duplicate documents. The smallest id labels each group and is marked as kept."""
    marked = mark_near_duplicates(
        _read_texts(spark, data_dir), MinHashConfig(min_percent)
    )
    return Store(spark, output_dir).write("near_copies", marked)


def classify_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding 20% of the ids out of training as a test set."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    held_out = (checksum % 5).eqNullSafe(0)
    docs = _read_texts(spark, data_dir)
    positives = read_table(spark, data_dir, "labels").where(
        ~held_out & (F.col("quality") == 1)
    )
    return score_quality(
        docs, fit_quality_model(docs.where(~held_out), positives)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


@scratch_scope()
def find_exact_copies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: str = "largest",
) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. By default the largest id is marked as kept."""
    marked = mark_exact_duplicates(
        _read_texts(spark, data_dir), keep, columns=["doc_id"]
    )
    return Store(spark, output_dir).write("exact_copies", marked)


@scratch_scope()
def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_file: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Assign document pieces to training sequences, with a checksum of each piece's token ids."""
    vocabulary_file = vocabulary_file or vocabulary_path(LOSSLESS_VOCABULARY)
    pieces = split_into_pieces(
        _read_texts(spark, data_dir), vocabulary_file, max_tokens
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return Store(spark, output_dir).write(
        "packed_pieces", assign_pieces_to_sequences(checksummed, max_tokens)
    )


@scratch_scope()
def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document and report the corpus frequency of linked ids."""
    a_file = a_file or vocabulary_path(LOSSLESS_VOCABULARY)
    aligner = Aligner(spark, a_file, b_file or vocabulary_path(PIECE_VOCABULARY))
    groups = aligner.align(_read_texts(spark, data_dir), ["groups", "links"])
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(
        groups.withColumn("groups_sha256", digest).drop("text", "groups")
    )
    report = aligner.support(aligned, aligner.count_links(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
    return Store(spark, output_dir).write("token_alignment", report)


@scratch_scope()
def search_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 50,
    ranking: Bm25 = Bm25(),
) -> DataFrame:
    """Retrieve the top ``k`` documents for each benchmark item as contamination candidates."""
    index = SignatureIndex.build(_read_texts(spark, data_dir))
    matches = index.search(read_table(spark, data_dir, "benchmark"), k, ranking)
    return Store(spark, output_dir).write("benchmark_matches", matches)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
