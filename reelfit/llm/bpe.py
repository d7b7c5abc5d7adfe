"""BPE encoding and decoding for DataFrames, producing the same ids as the ``tokenizers`` library.

Text is split at forced token boundaries and merges are applied to each fragment independently; see
:mod:`reelfit.llm.fragments`. The library is used only for the vocabulary's Unicode normalization
and pre-tokenization pattern. The vocabulary is broadcast, so executors do not need access to the
file. No shuffle is required.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.batches import (
    SliceTransform,
    lengths_to_offsets,
    from_byte_buffer,
    lists,
    map_slices,
)
from reelfit.llm.columns import text_or_empty, with_struct_fields
from reelfit.llm.fragments import Decoder, Encoder
from reelfit.llm.vocabulary import Vocabulary, load_vocabulary


def encode(
    docs: DataFrame, vocabulary_file: str, packed: bool = False, read_back: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens`` and ``token_ids``. No special tokens are inserted.

    With ``packed``, ids are returned in the format trainers read, a binary value of little-endian
    32-bit integers, instead of an array. With ``read_back``, they are also decoded into a
    ``decoded`` column in the same pass.

    Null or empty text yields no tokens, and text is never truncated. Special token strings in the
    input map to their ids. Duplicate rows get identical ids, and empty input produces empty output.
    Other columns pass through unless overwritten by an output column of the same name.
    """
    get_vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)
    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"

    def make_transform() -> SliceTransform:
        encoder = Encoder(get_vocabulary())
        decoder = Decoder(get_vocabulary())

        def encode_slice(texts: pa.Array) -> dict:
            ids, offsets = encoder.encode(texts)
            token_ids = (
                from_byte_buffer(ids, offsets * ids.itemsize)
                if packed
                else lists(ids, offsets)
            )
            decoded = decoder.decode(ids, offsets) if read_back else None
            return {
                "n_tokens": np.diff(offsets),
                "token_ids": token_ids,
                "decoded": decoded,
            }

        return encode_slice

    schema += ", decoded string" if read_back else ""
    return with_struct_fields(docs, map_slices(text_or_empty(), schema, make_transform))


def decode(df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Decode the ``token_ids`` array into a ``decoded`` column, including special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null or empty array yields an empty string. Arrays are never truncated,
    duplicate rows get identical text, and empty input produces empty output. Other columns pass
    through, except that an existing ``decoded`` column is overwritten.
    """
    get_vocabulary = broadcast_vocabulary(df.sparkSession, vocabulary_file)

    def make_transform() -> SliceTransform:
        decoder = Decoder(get_vocabulary())

        def decode_slice(token_ids: pa.Array) -> dict:
            ids = token_ids.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                token_ids.value_lengths().fill_null(0).to_numpy()
            )
            return {"decoded": decoder.decode(ids, offsets)}

        return decode_slice

    return with_struct_fields(
        df, map_slices(F.col("token_ids"), "decoded string", make_transform)
    )


def broadcast_vocabulary(
    spark: SparkSession, vocabulary_file: str
) -> Callable[[], Vocabulary]:
    """Broadcast a vocabulary and return a getter for use in tasks."""
    # A plain tuple can be unpickled on executors that do not have this package.
    broadcast_fields = spark.sparkContext.broadcast(
        tuple(load_vocabulary(vocabulary_file))
    )
    return lambda: Vocabulary(*broadcast_fields.value)
