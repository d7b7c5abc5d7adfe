import random

import pyarrow as pa
import pytest

from reelfit.llm import near_dedup
from reelfit.llm.minhash import MinHashConfig
from reelfit.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from reelfit.llm.stars import find_component_roots
from reelfit.runtime.session import create_small_dataframe
from tests.compare import tuples
from tests.llm import corpus
from tests.llm.corpus import replace_words, generate_text


def make_edge_case_texts() -> list[str | None]:
    """Build loose and tight clusters, an edit chain, boilerplate, duplicates and edge cases."""
    loose_base = generate_text("loose", 150)
    tight_base = generate_text("tight", 400)
    boilerplate = generate_text("notice", 90)
    edit_chain = [generate_text("chain", 100)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], step, 1))
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *(replace_words(loose_base, i, 1 + i % 3) for i in range(90)),
        *(
            replace_words(replace_words(loose_base, i // 2, 3), -i, 1)
            for i in range(200, 240)
        ),
        *(replace_words(tight_base, i, 1) for i in range(40)),
        *(f"{boilerplate} {generate_text(i, 3 + i)}" for i in range(40)),
        *edit_chain,
        *[tight_base.upper()] * 30,
        *(replace_words(generate_text("long", 30_000), i, 100) for i in range(2)),
    ]
    random.Random(0).shuffle(texts)
    return texts


def assert_groups(marked_df, texts, min_percent: int) -> None:
    groups = corpus.find_near_duplicate_groups(dict(enumerate(texts)), min_percent)
    assert corpus.collect_sorted(marked_df) == [
        (doc_id, len(corpus.shingles(text)), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("min_percent", "block_weight"), [(80, 250_000), (85, 4000)])
def test_duplicate_groups_match_all_pairs_comparison(spark, min_percent, block_weight):
    texts = make_edge_case_texts()
    marked_df = mark_near_duplicates(
        corpus.create_documents_df(spark, texts),
        MinHashConfig(min_percent),
        block_weight,
    )
    assert_groups(marked_df, texts, min_percent)


def fill_template(template: str, doc_id: int, n_fields: int) -> str:
    """Set ``n_fields`` random fields to a document-specific value. Every tenth word is a field."""
    words = template.split()
    for index in random.Random(doc_id).sample(range(5, len(words) - 5, 10), n_fields):
        words[index] = f"field{doc_id}"
    return " ".join(words)


@pytest.fixture
def probes(monkeypatch) -> set[int]:
    """Capture the nodes that are compared against entire neighborhoods during the test."""
    nodes, probe_tiles = set(), near_dedup.probe_tiles

    def probe_tiles_spy(sides_df):
        nodes.update(
            row.node for row in sides_df.where("probes").select("node").collect()
        )
        return probe_tiles(sides_df)

    monkeypatch.setattr(near_dedup, "probe_tiles", probe_tiles_spy)
    return nodes


@pytest.mark.parametrize(
    "n_fields", [3, 4], ids=["near the original only", "just short of it"]
)
def test_large_cluster_avoids_all_pairs_comparison(spark, probes, n_fields):
    template = generate_text("template", 204)
    texts = [*(fill_template(template, i, n_fields) for i in range(200)), template]
    marked_df = mark_near_duplicates(
        corpus.create_documents_df(spark, texts), MinHashConfig(85), block_weight=4000
    )
    assert_groups(marked_df, texts, 85)
    assert len(probes) <= 1


def test_finds_documents_connected_only_through_smaller_shingle_set(spark, probes):
    template = generate_text("template", 204)
    prefix = " ".join(template.split()[:184])
    texts = [*(fill_template(template, i, 4) for i in range(150)), template, prefix]
    texts += [f"{prefix} {generate_text(i, 18 + i)}" for i in range(20)]
    marked_df = mark_near_duplicates(
        corpus.create_documents_df(spark, texts), MinHashConfig(85), block_weight=700
    )
    assert_groups(marked_df, texts, 85)
    assert 1 <= len(probes) <= 2


def test_similarity_threshold_is_inclusive(spark, no_broadcasts):
    texts = [
        generate_text(1, 104),
        generate_text(1, 89),
        generate_text(2, 104),
        generate_text(2, 88),
    ]
    marked_df = mark_near_duplicates(
        corpus.create_documents_df(spark, texts), MinHashConfig(85)
    )
    assert [row.component_id for row in corpus.collect_sorted(marked_df)] == [
        0,
        0,
        2,
        3,
    ]


def test_minhash_signatures_approximate_jaccard_similarity():
    texts = [generate_text(i // 2, 204 - 100 * (i % 2)) for i in range(100)]
    signatures = MinHashConfig().sketch(pa.array(texts))["signature"].to_pylist()
    matches = [
        a == b for x, y in zip(signatures[::2], signatures[1::2]) for a, b in zip(x, y)
    ]
    assert sum(matches) / len(matches) == pytest.approx(0.5, abs=0.03)


def test_finds_component_roots_for_long_chains_and_hubs(spark):
    rng = random.Random(5)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 800)),
        (900, 900),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    labels = corpus.label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(
        create_small_dataframe(spark, edges, "a long, b long")
    ).rows
    assert dict(roots_df.collect()) == {
        node: root for node, root in labels.items() if node != root
    }


def test_rows_with_null_or_duplicate_ids_are_deduplicated_by_text(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    texts = [
        text_a,
        text_a,
        replace_words(text_a, 0, 1),
        text_b,
        replace_words(text_a, 1, 1),
        text_c,
    ]
    docs_df = corpus.create_documents_df(spark, texts, [1, 1, 5, 5, None, None])
    deduplicated_df = drop_near_duplicates(
        corpus.with_conflicting_columns(docs_df, "text_hash", "kept")
    )
    assert corpus.conflicting_columns_preserved(deduplicated_df)
    expected = {(1, text_a): 2, (5, text_b): 1, (None, text_c): 1}
    assert tuples(deduplicated_df.select("doc_id", "text")) == expected


@pytest.mark.parametrize("texts", [[], [None, "", ""]])
def test_handles_empty_input_and_null_or_empty_text(spark, texts):
    assert_groups(
        mark_near_duplicates(corpus.create_documents_df(spark, texts)), texts, 80
    )
