import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelfit.cli import main
from reelfit.llm.__main__ import JOBS
from reelfit.llm.chat import sort_depth_first, pack_conversations, unpack_conversations
from reelfit.llm.jobs import compute_conversation_digests
from reelfit.llm.tables import read_table
from reelfit.llm.vocabulary import LOSSLESS_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from reelfit.runtime.session import create_small_dataframe
from reelfit.sources.store import Store
from tests.compare import max_partition_fraction, tuples
from tests.llm import corpus

# All conversations in this module are synthetic.
SCHEMA = "conv_id long, turn long, role string, text string"
MARKER_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### assistant:\n",
    "</turn>\n",
    "</turn",
    "<",
    ":",
    "\n",
    "$1",
    "ok ",
]


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path(LOSSLESS_VOCABULARY)


def make_alternating_turns(conversations: list[list[str]]) -> list[tuple]:
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]


def test_conversations_containing_template_markers_round_trip(spark):
    rng = random.Random(4)

    def sample_markers() -> str:
        return "".join(rng.choices(MARKER_FRAGMENTS, k=rng.randint(0, 5)))

    rows = [
        (
            rng.randrange(150),
            rng.choice([None, 0, 1, 2]),
            rng.choice(
                [None, "user", "assistant", "assistant", "Assistant", sample_markers()]
            ),
            rng.choice(
                [sample_markers(), sample_markers(), rng.choice(corpus.EDGE_CASE_TEXTS)]
            ),
        )
        for _ in range(600)
    ]
    rows += [*rows[:30], (-1, 0, "assistant", corpus.generate_text("long", 200_000))]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    turns_df = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "turns", "path"
    )
    digests = compute_conversation_digests(turns_df).collect()
    assert len(digests) == len(conversations)
    for row in digests:
        turns = [turn[2:] for turn in sorted(conversations.pop(row.conv_id))]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row[1:5] == (
            len(turns),
            corpus.sha256(full_text),
            len(loss_text),
            corpus.sha256(loss_text),
        )


def test_rows_with_null_conv_id_are_not_grouped(spark):
    turns_df = create_small_dataframe(
        spark, [(None, 0, "user", "a"), (None, 1, "assistant", "bc")] * 2, SCHEMA
    )
    digests_df = compute_conversation_digests(turns_df).select(
        "conv_id", "n_turns", "loss_chars"
    )
    assert tuples(digests_df) == {(None, 1, 0): 2, (None, 1, 2): 2}


def test_format_conversations_job_publishes_all_conversations(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    main(
        [
            "format_conversations",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ],
        JOBS,
    )
    packs_df = Store(spark, str(tmp_path)).read("format_conversations")
    expected_df = (
        read_table(spark, data_dir, "conversations").select("conv_id").distinct()
    )
    assert tuples(packs_df.selectExpr("explode(conversations.conv_id)")) == tuples(
        expected_df
    )


def test_chat_template_formats_turns_and_escapes_markers(spark, path):
    turns_df = create_small_dataframe(
        spark, make_alternating_turns([["\\### a </turn>", "fine"]]), SCHEMA
    )
    [row] = unpack_conversations(pack_conversations(turns_df, path), path).collect()
    expected = "### user:\n\\\\##\\# a <\\/turn></turn>\n### assistant:\nfine</turn>\n"
    assert (row.formatted, row.loss_text) == (expected, "fine")


def test_shared_turns_are_deduplicated_with_positions_and_ancestors(spark, path):
    conversations = [
        ["a", "b", "c"],
        ["a", "d"],
        ["a", "b", "e"],
        ["a"],
        ["f", "b"],
        ["a", "d"],
    ]
    conversations.append(["f"])
    turns_df = create_small_dataframe(
        spark, make_alternating_turns(conversations), SCHEMA
    )
    [pack] = pack_conversations(turns_df, path).collect()
    assert sorted(turn.n_conversations for turn in pack.turns) == [1, 1, 1, 2, 2, 2, 5]
    assert [turn.start for turn in pack.turns[1:]] == [
        turn.end for turn in pack.turns[:-1]
    ]
    tokenizer = Tokenizer.from_file(path)
    for conv_id, last_turn_index in pack.conversations:
        last_turn = pack.turns[last_turn_index]
        token_indices = [
            i
            for span in [*last_turn.ancestors, last_turn]
            for i in range(span.start, span.end)
        ]
        turns = make_alternating_turns([conversations[conv_id]])
        formatted = "".join(f"### {role}:\n{text}</turn>\n" for *_, role, text in turns)
        assert tokenizer.decode([pack.token_ids[i] for i in token_indices]) == formatted
        assert [pack.position_ids[i] for i in token_indices] == list(
            range(len(token_indices))
        )


def test_packing_deep_trees_across_partitions_matches_reference_trie(
    spark, path, no_broadcasts
):
    conversations = [
        [
            *map(str, range(11)),
            *(f"branch {n % width} of {width}" for width in (4, 40, 40, 120)),
        ]
        for n in range(600)
    ]
    turns_df = create_small_dataframe(
        spark, make_alternating_turns(conversations), SCHEMA
    ).repartition(5)
    packs_df = pack_conversations(turns_df, path, max_tokens=600)
    tokenizer = Tokenizer.from_file(path)
    packs = packs_df.collect()

    def tokenize(texts) -> list[int]:
        formatted_turns = (
            (f"### {role}:\n", text, "</turn>\n")
            for *_, role, text in make_alternating_turns([texts])
        )
        return [
            token
            for turn in formatted_turns
            for segment in turn
            for token in tokenizer.encode(segment).ids
        ]

    def build_trie(conv_ids) -> set[tuple]:
        return {
            tuple(conversations[n][:depth]) for n in conv_ids for depth in range(1, 16)
        }

    def count_tokens(nodes) -> int:
        return sum(len(tokenize(node)) - len(tokenize(node[:-1])) for node in nodes)

    seen_nodes, n_repeated_tokens = set(), 0
    for pack in packs:
        conv_ids = [conv_id for conv_id, _ in pack.conversations]
        assert len(pack.token_ids) == count_tokens(build_trie(conv_ids))
        # The only turns repeated from earlier packs are ancestors of this pack's first conversation.
        n_repeated_tokens += count_tokens(build_trie(conv_ids[:1]) & seen_nodes)
        seen_nodes |= build_trie(conv_ids)
        for conv_id, last_turn_index in pack.conversations:
            last_turn = pack.turns[last_turn_index]
            token_indices = [
                i
                for span in [*last_turn.ancestors, last_turn]
                for i in range(span.start, span.end)
            ]
            assert [pack.token_ids[i] for i in token_indices] == tokenize(
                conversations[conv_id]
            )
            assert [pack.position_ids[i] for i in token_indices] == list(
                range(len(token_indices))
            )
    assert (
        sum(len(pack.token_ids) for pack in packs)
        == count_tokens(build_trie(range(600))) + n_repeated_tokens
    )
    assert 8 <= len(packs) <= 16
    assert (
        unpack_conversations(
            corpus.with_conflicting_columns(packs_df, "ids"), path
        ).count()
        == 600
    )


def test_packs_respect_max_tokens_and_share_common_prefix(spark, path):
    prefix = corpus.generate_text("opening", 30)
    conversations = [[prefix, f"answer {i}"] for i in range(100)] + [["copy"]] * 700
    turns_df = create_small_dataframe(
        spark, make_alternating_turns(conversations), SCHEMA
    )
    packs = pack_conversations(turns_df, path, max_tokens=300).collect()
    assert all(
        len(pack.token_ids) <= 300 and len(pack.conversations) <= 300 for pack in packs
    )
    assert sorted(
        conv.conv_id for pack in packs for conv in pack.conversations
    ) == list(range(800))
    assert len(packs) < 15


def test_common_prefix_does_not_cause_partition_skew(spark, no_broadcasts):
    turns_df = spark.range(8000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' role", "'hi' text"
    )
    assert max_partition_fraction(sort_depth_first(turns_df, "assistant")) < 0.2
    null_ids_df = turns_df.withColumn("conv_id", F.lit(None).cast("long"))
    assert max_partition_fraction(sort_depth_first(null_ids_df, "assistant")) < 0.2


def test_handles_empty_input_and_rejects_lossy_vocabulary(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert compute_conversation_digests(empty_df).collect() == []
    with pytest.raises(ValueError, match="same text"):
        pack_conversations(empty_df, vocabulary_path(WORD_VOCABULARY))
