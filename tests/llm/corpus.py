"""Small test corpora and reference implementations for verifying results.

All texts are synthetic.
"""

import hashlib
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.runtime.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "TWO   WORDS\n",
    "École ÉCOLE école İı ΟΔΟΣ ß",
    "no\u00a0break\u2003spaces\u0085here\x1c\x00",
    "漢字かな 😀👍🏽 e\u0301",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "range",
    "key",
    "content",
    "node",
    "rank",
    "bin",
    "col",
    "_salt",
    "a.b",
)

_LETTERS = "etaoinshrdlucmfwyp"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    word_letters = (rng.choices(_LETTERS, k=rng.randint(2, 8)) for _ in range(n_words))
    return " ".join(map("".join, word_letters))


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def conflicting_columns_preserved(df: DataFrame) -> bool:
    rows = df.collect()
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(lowercase_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_groups(
    texts: dict[int, str | None], min_percent: int
) -> dict[int, int]:
    """Map each document to its component's smallest id, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= min_percent * (
            len(a) + len(b) - n_shared
        )

    edges = [
        (a, b)
        for a in shingle_sets
        for b in shingle_sets
        if a < b and is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return label_connected_components(shingle_sets, edges)
