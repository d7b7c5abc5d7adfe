"""Format and pack conversations for training, deduplicating shared prefixes.

Each turn is rendered as ``### role:\\n``, its text, then ``</turn>\\n``. Sequences in the text that
look like these delimiters are backslash-escaped to prevent turn injection.

Conversations that start with the same turns form a prefix tree. Sorting them by their turns gives
a depth-first traversal, so the tree is streamed in one pass and never fully held in memory. The
output is split into packs of bounded size, which also spreads out a heavily skewed prefix, such
as one shared by a third of all conversations.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfit.llm.batches import lengths_to_offsets, ranges, iter_slices
from reelfit.llm.bpe import broadcast_vocabulary
from reelfit.llm.columns import text_or_empty
from reelfit.llm.fragments import Decoder, Encoder
from reelfit.llm.prefix_tree import Turn, pack_depth_first
from reelfit.operators.skew import with_row_number

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"

# Characters to escape: the backslash itself and one character within each delimiter.
_TEXT_ESCAPE_PATTERN = r"\\|(?<=##)#|(?<=<)/(?=turn>)"
_ROLE_ESCAPE_PATTERN = _TEXT_ESCAPE_PATTERN + r"|(?<=:)\n"
_PACK_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<
        start int, end int, n_conversations int, ancestors array<struct<start int, end int>>>>,
    conversations array<struct<conv_id {id_type}, last_turn int>>
"""


def pack_conversations(
    turns_df: DataFrame,
    vocabulary_file: str,
    max_tokens: int = 8192,
    target_role: str = "assistant",
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per pack.

    - ``token_ids``: tokens of the pack's prefix tree, depth-first, with each turn stored once.
    - ``position_ids``: each token's position within the conversations that contain it.
    - ``loss_mask``: true for the text of ``target_role`` turns, excluding delimiters.
    - ``turns``: each turn's ``start`` and ``end`` token offsets, the ``n_conversations`` sharing
      it, and the ``ancestors`` spans it attends to in addition to its own preceding tokens.
    - ``conversations``: each ``conv_id`` with the index of its ``last_turn``.

    The vocabulary must be lossless. A conversation longer than ``max_tokens`` gets an oversized
    pack rather than being truncated. Pack assignment depends on partitioning, but the content of
    each conversation does not.

    Null roles and text are treated as empty, a null ``turn`` sorts last, and each row with a null
    ``conv_id`` is a separate conversation. Ties in ``turn`` are broken by role, then text, and
    duplicate rows are kept. Other columns are ignored, and empty input produces empty output.
    """
    get_vocabulary = broadcast_vocabulary(turns_df.sparkSession, vocabulary_file)
    if get_vocabulary().normalizer or get_vocabulary().separator:
        raise ValueError(
            "conversations need a vocabulary that decodes to the very same text"
        )
    id_type = turns_df.select("conv_id").schema[0].dataType.simpleString()
    schema = StructType.fromDDL(_PACK_SCHEMA.format(id_type=id_type))
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = _tokenize_conversations(batches, Encoder(get_vocabulary()))
        for pack in pack_depth_first(conversations, max_tokens):
            yield pa.RecordBatch.from_pylist([pack], arrow_schema)

    return sort_depth_first(turns_df, target_role).mapInArrow(pack_partition, schema)


def unpack_conversations(packs_df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Reconstruct each conversation from its attention spans, as the model would see it.

    Returns ``conv_id``, ``formatted``, ``n_tokens``, ``turns`` (``role`` and ``text``) and
    ``loss_text``, the text where the loss mask is true. The last two columns are unescaped.

    Null and duplicate ids appear once per packed occurrence, null text is returned as an empty
    string, and conversations are never truncated. Other input columns are ignored, and empty
    input produces empty output.
    """
    get_vocabulary = broadcast_vocabulary(packs_df.sparkSession, vocabulary_file)
    id_type = (
        packs_df.schema["conversations"]
        .dataType.elementType["conv_id"]
        .dataType.simpleString()
    )

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(get_vocabulary())
        for batch in batches:
            for pack in batch.to_struct_array():
                yield _read_pack(pack, decoder)

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    decoded_df = packs_df.select(
        "token_ids", "loss_mask", "turns", "conversations"
    ).mapInArrow(
        unpack_partition,
        f"ids array<{id_type}>, formatted string, n_tokens long, loss_text string",
    )
    parsed_df = decoded_df.withColumns(
        {
            "turns": F.transform(
                F.array_remove(F.split("formatted", TURN_END), ""), parse_turn
            ),
            "loss_text": _unescape(F.col("loss_text")),
        }
    )
    return parsed_df.select(
        F.explode("ids").alias("conv_id"), "formatted", "n_tokens", "turns", "loss_text"
    )


def sort_depth_first(turns_df: DataFrame, target_role: str) -> DataFrame:
    """Return one row of rendered turns per conversation, sorted so shared prefixes are adjacent.

    Rows are sorted globally by their full path of turn hashes, so prefixes of any length are
    grouped. Ties are broken by id, or by row number if the id is null, so identical paths can
    span multiple partitions.
    """

    def hash_turn(turn: Column) -> Column:
        return F.xxhash64(turn.role, turn.text)

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(TURN_START), _escape(turn.role, _ROLE_ESCAPE_PATTERN), F.lit(ROLE_END)
        )
        pieces = F.array(
            header, _escape(turn.text, _TEXT_ESCAPE_PATTERN), F.lit(TURN_END)
        )
        return F.struct(
            pieces.alias("pieces"), (turn.role == target_role).alias("trained")
        )

    sort_keys = (F.isnull("turn"), F.col("turn"))
    turn_struct = F.struct(
        *sort_keys, *(text_or_empty(name).alias(name) for name in ("role", "text"))
    )
    grouped_turns = turns_df.where("conv_id IS NOT NULL").groupBy("conv_id")
    null_id_df = turns_df.where("conv_id IS NULL").select(
        "conv_id", F.array(turn_struct).alias("turns")
    )
    return (
        grouped_turns.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .unionByName(with_row_number(null_id_df, "number"), allowMissingColumns=True)
        .withColumn("path", F.transform("turns", hash_turn))
        .repartitionByRange("path", "conv_id", "number")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", F.transform("turns", render_turn).alias("turns"))
    )


def _escape(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple]:
    """Yield each conversation's id and tokenized turns.

    Delimiters and text are encoded separately so that no token spans both.
    """
    for batch in batches:
        for batch_slice in iter_slices(batch.to_struct_array()):
            conv_ids, conversations = batch_slice.flatten()
            pieces, is_target = conversations.flatten().flatten()
            ids, offsets = encoder.encode(pieces.flatten())
            ids = ids.astype(np.int32)
            piece_mask = np.outer(
                is_target.to_numpy(zero_copy_only=False), [False, True, False]
            )
            loss_mask = np.repeat(piece_mask.ravel(), np.diff(offsets))
            turns = [Turn(ids[a:b], loss_mask[a:b]) for a, b in pairwise(offsets[::3])]
            turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
            yield from zip(
                conv_ids.to_pylist(), (turns[a:b] for a, b in pairwise(turn_offsets))
            )


def _read_pack(pack: pa.StructScalar, decoder: Decoder) -> pa.RecordBatch:
    """Decode a pack into one row per final turn, with the ids of all conversations ending there."""
    ids = pack["token_ids"].values.to_numpy()
    loss_mask = pack["loss_mask"].values.to_numpy(zero_copy_only=False)
    turns = pack["turns"].as_py()
    conv_ids, last_turns = pack["conversations"].values.flatten()
    conv_ids_by_last_turn = {}
    for conv_id, last_turn in zip(conv_ids.to_pylist(), last_turns.to_pylist()):
        conv_ids_by_last_turn.setdefault(last_turn, []).append(conv_id)

    def get_attended_indices(turn: dict) -> np.ndarray:
        starts, ends = np.array(
            [(s["start"], s["end"]) for s in [*turn["ancestors"], turn]]
        ).T
        return ranges(starts, ends - starts)

    conv_indices = [
        get_attended_indices(turns[last_turn]) for last_turn in conv_ids_by_last_turn
    ]
    indices = np.concatenate(conv_indices)
    offsets = lengths_to_offsets([len(idx) for idx in conv_indices])
    return pa.record_batch(
        {
            "ids": pa.array(
                list(conv_ids_by_last_turn.values()), pa.list_(conv_ids.type)
            ),
            "formatted": decoder.decode(ids[indices], offsets),
            "n_tokens": np.diff(offsets),
            "loss_text": decoder.decode(
                ids[indices[loss_mask[indices]]],
                lengths_to_offsets(loss_mask[indices])[offsets],
            ),
        }
    )
