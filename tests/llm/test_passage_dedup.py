import random
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from unittest.mock import create_autospec

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm import compact_windows, stretches
from reelfit.llm.batches import lengths_to_offsets, ranges
from reelfit.llm.compact_windows import (
    PassageSearchConfig,
    SourceTokens,
    build_cartesian_tree_nodes,
)
from reelfit.llm.jobs import dedup_passages
from reelfit.llm.later_holders import BLOCK_BYTES
from reelfit.llm.passage_dedup import drop_repeated_passages, with_excerpts
from reelfit.llm.tables import read_table
from reelfit.llm.words import Words
from reelfit.runtime.files import Location
from reelfit.runtime.session import session_settings
from tests.compare import max_partition_fraction, tuples
from tests.llm import corpus
from tests.llm.corpus import replace_words, generate_text


def removed_parts(row, original: str) -> list[str]:
    return [
        original.encode()[passage.start : passage.end].decode()
        for passage in row.passages
    ]


def get_word_windows(text: str | None) -> set[tuple[str, ...]]:
    words = corpus.split_words(corpus.lowercase_ascii(text))
    return {tuple(words[i : i + 50]) for i in range(len(words) - 49)}


def covered(spans) -> set[int]:
    return {offset for start, end, *_ in spans for offset in range(start, end)}


def perturb_text(text: str, seed: int, rate: float) -> str:
    """Randomly substitute, insert and delete words at the given rate."""
    rng, words = random.Random(seed), []
    for word in text.split():
        edits = [["other"], [word, "more"], []]
        words += rng.choice(edits) if rng.random() < rate else [word]
    return " ".join(words)


def generate_templated_pages(n_pages: int) -> list[str]:
    """Generate pages from one synthetic template, filling each slot from a small set of values."""
    rng = random.Random(0)
    parts = [generate_text(("template", n), 16) for n in range(8)]
    return [
        " ".join(f"{part} v{rng.randrange(6)}" for part in parts)
        for _ in range(n_pages)
    ]


def reference_near_duplicate_offsets(texts: list[str]) -> Iterator[set[int]]:
    """Yield each text's byte offsets in 50-word windows at least 80% similar to one in an earlier text."""
    window_ids = {}
    inverted_index = defaultdict(list)
    sizes = []
    for text in texts:
        spans, words, offsets = (
            [match.span() for match in re.finditer(r"\S+", text)],
            text.split(),
            set(),
        )
        windows = [
            corpus.shingles(" ".join(words[i : i + 50])) for i in range(len(words) - 49)
        ]
        earlier_sizes = np.array(sizes)
        postings = {
            shingle: np.array(inverted_index[shingle], int)
            for shingle in corpus.shingles(text)
        }
        for i, window in enumerate(windows):
            overlaps = np.bincount(
                np.concatenate([postings[shingle] for shingle in window]),
                minlength=len(sizes),
            )
            if np.any(5 * overlaps >= 4 * (len(window) + earlier_sizes - overlaps)):
                offsets.update(range(spans[i][0], spans[i + 49][1]))
        for window in set(map(frozenset, windows)) - window_ids.keys():
            window_ids[window] = len(sizes)
            sizes.append(len(window))
            for shingle in window:
                inverted_index[shingle].append(window_ids[window])
        yield offsets


def assert_dedup_complete_and_sound(rows, texts) -> None:
    """Assert no 50-word window of an earlier text remains and all removed passages match earlier texts."""
    earlier_windows, earlier_shingles = set(), set()
    for row, text in zip(rows, texts, strict=True):
        assert not get_word_windows(row.text) & earlier_windows
        for part in removed_parts(row, text):
            shingles = corpus.shingles(part)
            assert len(corpus.split_words(part)) >= 50 and len(
                shingles & earlier_shingles
            ) >= 0.8 * len(shingles)
        assert len((row.text or "").encode()) + row.removed_bytes == len(
            (text or "").encode()
        )
        earlier_windows |= get_word_windows(text)
        earlier_shingles |= corpus.shingles(text)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1), st.integers(1, 8)
)
def test_each_long_passage_maps_to_one_window_rooted_at_its_minimum(texts, width):
    values = np.array(sum(texts, []), np.uint64)
    bounds = lengths_to_offsets(list(map(len, texts)))
    left, root, right = build_cartesian_tree_nodes(
        values << np.uint64(32), bounds, width
    )
    for text_start, text_end in zip(bounds, bounds[1:]):
        for start in range(text_start, text_end):
            for end in range(start + width, text_end + 1, 3):
                [root_index] = root[
                    (left <= start) & (start <= root) & (root < end) & (end <= right)
                ]
                assert values[root_index] == values[start:end].min()


def test_window_count_is_much_smaller_than_word_count():
    for text in (generate_text(0, 50_000), "again " * 50_000):
        assert 0 < len(PassageSearchConfig().windows(pa.array([text]))) < 14_000


_TOKENS = st.lists(st.integers(0, 12), min_size=1, max_size=30)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(_TOKENS, st.lists(_TOKENS, max_size=6), st.sampled_from([0.1, 0.5, 0.8]))
def test_indexed_similarity_matches_brute_force(source_tokens, queries, threshold):
    hashes = np.random.default_rng(0).integers(1 << 64, size=13, dtype=np.uint64)
    source = SourceTokens(hashes[source_tokens])
    for query in queries * 2:
        windows = [
            source_tokens[i : i + len(query)]
            for i in range(max(len(source_tokens) - len(query), 0) + 1)
        ]
        best = max(windows, key=lambda window: sum(token in query for token in window))
        jaccard = len({*query} & {*best}) / len({*query, *best})
        assert source.similarity(hashes[query], threshold) == (
            jaccard if jaccard >= threshold else None
        )


@pytest.mark.parametrize("periodic", [False, True])
@pytest.mark.parametrize("spacing", [40, 60])
def test_long_near_duplicate_does_not_rescan_source_per_span(
    monkeypatch, periodic, spacing
):
    source = "to and fro " * 20_000 if periodic else generate_text("source", 60_000)
    edited = [
        f"edit{i}" if i % spacing == 0 else word
        for i, word in enumerate(source.split())
    ]
    read_counts = []

    def ranges_spy(starts, lengths):
        read_counts.append(lengths.sum())
        return ranges(starts, lengths)

    monkeypatch.setattr(compact_windows, "ranges", ranges_spy)
    PassageSearchConfig().verify(
        pa.array([{"own": " ".join(edited), "source": source}])
    )
    assert sum(read_counts) < 20 * len(edited)


def test_finds_passage_spanning_middle_edit_of_dissimilar_copy():
    source = generate_text("source", 79).split()
    edited = [f"edit{i}" if i in (8, 39, 70) else word for i, word in enumerate(source)]
    pair = {"own": " ".join(edited), "source": " ".join(source)}
    [[(start, end, similarity)]] = PassageSearchConfig().verify(pa.array([pair]))[
        "found"
    ]
    assert pair["own"][start:end].split() == edited[9:70] and similarity == 52 / 62


@pytest.mark.parametrize("seed", range(60))
def test_verification_coverage_matches_brute_force(seed):
    # Synthetic copies with word substitutions, insertions and deletions; some sources are repetitive.
    rng = np.random.default_rng(seed)
    source = generate_text(seed, 130).split()
    source[60:60] = source[60 - seed % 20 : 60] * (seed % 3)
    if seed % 4 == 0:
        source[20:] = (source[20 : 21 + seed // 2] * 110)[:110]
    edited = list(source)
    for i in rng.integers(len(edited), size=rng.integers(3, 7)):
        edited[i : i + rng.integers(3)] = [f"edit{i}"] * rng.integers(3)
    pair = {"own": " ".join(edited), "source": " ".join(source)}
    words = Words(pa.array(list(pair.values())))
    tokens, bounds = words.shingles(5)
    source_tokens = SourceTokens(tokens[bounds[1] :])
    shared = np.flatnonzero(source_tokens.holds(tokens[: bounds[1]]))
    expected = set()
    for low, high in combinations(range(len(shared)), 2):
        first = shared[low]
        last = shared[high]
        gaps = np.diff(shared[low : high + 1]) - 1
        is_candidate = (
            last - first + 1 >= 46 and high - low + 1 >= 0.8 * 46 and gaps.max() < 23
        )
        if is_candidate and source_tokens.similarity(tokens[first : last + 1], 0.8):
            expected.update(range(words.starts[first], words.ends[last + 4]))
    [matches] = PassageSearchConfig().verify(pa.array([pair]))["found"]
    assert {
        offset for start, end, _ in matches for offset in range(start, end)
    } == expected


def test_batched_fast_path_for_simple_chains_matches_general_path(monkeypatch):
    pairs = []
    for seed in range(300):
        source = generate_text(seed, 60 + seed)
        pairs.append(
            {
                "own": perturb_text(source, seed, 0.025),
                "source": source[: seed * 9 + 230],
            }
        )
    actual = PassageSearchConfig().verify(pa.array(pairs))["found"]
    monkeypatch.setattr(stretches, "_MOST_DRIFT", -1)
    expected = PassageSearchConfig().verify(pa.array(pairs))["found"]
    assert (
        list(map(covered, actual)) == list(map(covered, expected))
        and sum(map(bool, actual)) > 250
    )


def test_periodic_text_just_below_threshold_avoids_exhaustive_search(monkeypatch):
    line = generate_text("line", 30)
    tail = generate_text("tail", 14)
    pair = {
        "own": f"{replace_words(line, 0, 1)} " * 57 + tail,
        "source": f"{line} " * 58 + tail,
    }
    shortfall_spy = create_autospec(
        SourceTokens.shortfall, side_effect=SourceTokens.shortfall
    )
    monkeypatch.setattr(SourceTokens, "shortfall", shortfall_spy)
    assert PassageSearchConfig().verify(pa.array([pair]))["found"] == [[]]
    assert shortfall_spy.call_count < 300


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 4000], ids=["one tile", "many tiles"]
)
def test_dedup_has_high_recall_against_all_pairs_search(spark, block_bytes):
    boilerplate = generate_text("hot line", 20)
    originals = [generate_text(("original", n), 160) for n in range(6)]
    texts = [
        f"{boilerplate} {perturb_text(originals[n % 6], n, 0.02)}" for n in range(72)
    ]
    texts += generate_templated_pages(90)
    docs = corpus.create_documents_df(spark, texts)
    rows = corpus.collect_sorted(drop_repeated_passages(docs, block_bytes=block_bytes))
    expected = list(reference_near_duplicate_offsets(texts))
    n_found = sum(
        len(covered(row.passages) & offsets) for row, offsets in zip(rows, expected)
    )
    assert n_found >= 0.9 * sum(map(len, expected)) > 50_000
    assert_dedup_complete_and_sound(rows, texts)


def test_intermediate_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    row_counts, write_table = [], Location.write_table

    def write_table_spy(location, rows, **options):
        stored = write_table(location, rows, **options)
        row_counts[-1] += ds.dataset(location.path).count_rows()
        return stored

    monkeypatch.setattr(Location, "write_table", write_table_spy)
    for n_pages in (300, 600):
        row_counts.append(0)
        drop_repeated_passages(
            corpus.create_documents_df(spark, generate_templated_pages(n_pages))
        )
    assert row_counts[1] < 2.2 * row_counts[0]


def test_removes_exact_duplicates_at_word_boundaries_and_keeps_first_occurrence(spark):
    boilerplate = "é " + generate_text("hot", 49)
    short = generate_text("short", 49)
    texts = [
        f"{generate_text(n, n % 70)} x{n} {boilerplate} y{n} {generate_text(-n - 1, 30)}"
        for n in range(150)
    ]
    texts += [f"a{n} {short} b{n} {generate_text((n, 1), 80)}" for n in range(5)]
    reformatted = boilerplate.replace(" ", "\n ").replace("e", "E")
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        f"{generate_text('long', 300_000)} {reformatted}",
    ]
    rows = corpus.collect_sorted(
        drop_repeated_passages(corpus.create_documents_df(spark, texts))
    )
    assert [len(row.passages) for row in rows] == [0] + [1] * 149 + [0] * 15 + [1]
    assert all(removed_parts(rows[n], texts[n]) == [boilerplate] for n in range(1, 150))
    assert [row.text for row in rows[150:-1]] == texts[150:-1]
    assert rows[0].text == texts[0] and rows[0].times_copied == 150


def test_removes_near_duplicates_and_keeps_dissimilar_passages(spark, no_broadcasts):
    passages = [generate_text(("passage", n), 120) for n in range(200)]
    edited = [
        replace_words(passage, n, 2 if n < 150 else 40)
        for n, passage in enumerate(passages)
    ]
    texts = [
        f"{generate_text(n, 60)} {passage} {generate_text(-n - 1, 60)}"
        for n, passage in enumerate(passages + edited)
    ]
    rows = corpus.collect_sorted(
        drop_repeated_passages(corpus.create_documents_df(spark, texts))
    )
    removed_fractions = [
        row.removed_bytes / len(passage)
        for row, passage in zip(rows, passages + edited)
    ]
    assert sum(fraction > 0.85 for fraction in removed_fractions[200:350]) >= 0.97 * 150
    assert not any(removed_fractions[:200] + removed_fractions[350:])
    assert_dedup_complete_and_sound(rows, texts)


def test_common_phrases_in_earlier_documents_do_not_mask_duplicates(spark):
    passage = generate_text("passage", 60).split()
    phrases = [" ".join(passage[i : i + 5]) for i in range(56)]
    texts = [
        f"{generate_text(n, 60)} {phrase} {generate_text(-n - 1, 60)}"
        for n, phrase in enumerate(phrases)
    ]
    texts += [" ".join(passage)] * 2 + ["again " * 3000, "Again " * 2000]
    rows = corpus.collect_sorted(
        drop_repeated_passages(corpus.create_documents_df(spark, texts))
    )
    assert [row.text.strip() for row in rows[-3::2]] == ["", ""]
    assert_dedup_complete_and_sound(rows, texts)


def test_partial_match_in_earlier_document_does_not_mask_duplicates(spark):
    passage = generate_text("passage", 51)
    texts = [
        f"{generate_text(0, 60)} {' '.join(passage.split()[1:50])} {generate_text(1, 60)}"
    ]
    texts += [
        f"{generate_text(n, 40)} x{n} {passage} y{n} {generate_text(-n, 40)}"
        for n in (2, 3, 4)
    ]
    rows = corpus.collect_sorted(
        drop_repeated_passages(corpus.create_documents_df(spark, texts))
    )
    assert list(map(removed_parts, rows, texts)) == [[], [], [passage], [passage]]
    assert [row.times_copied for row in rows] == [0, 2, 0, 0]


def test_finds_exact_duplicates_when_other_passages_share_signatures(spark):
    texts = []
    for seed in range(40):
        # The first occurrence is itself removed as a near-duplicate, or follows one in the same text.
        original = generate_text(("original", seed), 200).split()
        passage = generate_text(seed, 52)
        edited = [*original[:100], "new", *original[101:106], "words", *original[107:]]
        texts += map(" ".join, (original, edited, edited[80:131]))
        texts += [
            f"{replace_words(passage, seed, 1)} {generate_text(-seed - 1, 90)} {passage}",
            passage,
        ]
    texts += [
        f"{generate_text('a', 60)} {'to and fro ' * 20} {generate_text('b', 60)}",
        "to and fro " * 200,
    ]
    rows = corpus.collect_sorted(
        drop_repeated_passages(corpus.create_documents_df(spark, texts))
    )
    assert {row.text.strip() for row in [*rows[2::5], *rows[4::5], rows[-1]]} == {""}
    assert [row.text for row in rows[3::5]] == texts[3::5]
    assert_dedup_complete_and_sound(rows, texts)


def test_finds_near_duplicates_despite_many_false_positive_candidates(spark):
    def get_signatures(*texts: str) -> set[int]:
        return set(
            PassageSearchConfig().windows(pa.array(texts))["signature"].to_pylist()
        )

    distractors, originals, copies = [], [], []
    for seed in range(12):
        # Synthetic 38-word fragments share the passage's signatures but are too short to match it.
        words = generate_text(("passage", seed), 50).split()
        original = " ".join(words)
        copy = " ".join([*words[:25], "changed", *words[26:]])
        fragments = [" ".join(words[n % 13 : n % 13 + 38]) for n in range(52)]
        fragments = [
            f"{fragment} {generate_text((seed, n), 12)}"
            for n, fragment in enumerate(fragments)
        ]
        if (
            common := get_signatures(original) & get_signatures(copy)
        ) and common <= get_signatures(*fragments):
            distractors += fragments
            originals.append(original)
            copies.append(copy)
    assert len(copies) >= 8
    texts = distractors + originals + copies
    rows = corpus.collect_sorted(
        drop_repeated_passages(corpus.create_documents_df(spark, texts))
    )
    assert [row.text for row in rows] == distractors + originals + [""] * len(copies)
    for row in rows[-len(copies) :]:
        [passage] = row.passages
        assert (passage.source_id, passage.similarity) == (
            row.doc_id - len(copies),
            41 / 51,
        )


def test_excerpts_for_hot_source_are_spread_across_partitions(spark):
    texts = [generate_text(seed, 100) for seed in range(50)]
    docs = corpus.create_documents_df(spark, texts).selectExpr("*", "0 AS version")
    requests = spark.range(6000).selectExpr(
        "id",
        "if(id < 50, id, 7) doc_id",
        "0 version",
        "int(id % 90) start",
        "int(id % 90 + 9) end",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        excerpts = with_excerpts(requests, docs, copy_weight=50_000)
        assert max_partition_fraction(excerpts) < 0.25
        rows = corpus.collect_sorted(excerpts, "id")
    assert [row.id for row in rows] == list(range(6000))
    assert all(row.excerpt == texts[row.doc_id][row.start : row.end] for row in rows)


def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    docs = corpus.create_documents_df(
        spark, [text, text, text, other_text, text], [1, 1, 2, 2, None]
    )
    deduped = drop_repeated_passages(
        corpus.with_conflicting_columns(docs, "version", "passages")
    )
    assert corpus.conflicting_columns_preserved(deduped)
    expected = {(1, text): 2, (2, ""): 1, (2, other_text): 1, (None, text): 1}
    assert tuples(deduped.select("doc_id", "text")) == expected
    assert drop_repeated_passages(docs.limit(0)).collect() == []


def test_job_removes_all_duplicate_passages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = [
        doc.text
        for doc in corpus.collect_sorted(read_table(spark, data_dir, "documents"))
    ]
    assert_dedup_complete_and_sound(
        corpus.collect_sorted(dedup_passages(spark, data_dir)), texts
    )
