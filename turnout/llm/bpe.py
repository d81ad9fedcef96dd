"""Byte-level BPE encoding and decoding of a text column, without a shuffle.

Token ids are packed into a binary column as little-endian uint32 values, the layout that training
data loaders memory-map. Use ``unpack_token_ids`` to convert them to an array column.
"""

import functools
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.llm.arrays import binary_array, get_bytes_and_offsets, iter_chunks
from turnout.llm.tables import text_or_empty, with_positional_names
from turnout.llm.transducer import BpeTransducer, Utf8StreamDecoder, parse_ranks
from turnout.sources.files import Location

# GPT-2 pre-tokenization pattern. Splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Character class implied by each byte. _SIGN and _LETTER are ASCII; _WIDE is non-ASCII.
_MAYBE_WHITE, _SPACE, _SIGN, _LETTER, _WIDE = range(5)
_KIND_OF_BYTE = {
    **dict.fromkeys([*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3], _MAYBE_WHITE),
    **dict.fromkeys(b" ", _SPACE),
    **dict.fromkeys(range(0x21, 0x80), _SIGN),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
}
_BYTE_KINDS = bytes(_KIND_OF_BYTE.get(byte, _WIDE) for byte in range(256))

_CHUNK_BYTES = 7 * 2**20
_CACHE_BYTES = 20 * 2**20
_TOKENS_PER_FEED = 256


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens.

    ``ranks_path`` points to a rank file in tiktoken format, and the ids match tiktoken's output
    without special tokens. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return _with_n_tokens(
        _transform_text(docs, ranks_path, _Tokenizer.encode, "token_ids binary")
    )


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, without transferring the token ids back to Spark."""
    return _transform_text(docs, ranks_path, _Tokenizer.count, "n_tokens long")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``token_ids`` with ``text``. Null decodes to an empty string.

    Unknown ids, invalid UTF-8 and sequences truncated mid-character decode to U+FFFD. Trailing
    bytes after the last complete id are ignored.
    """
    ids = F.coalesce("token_ids", F.lit(b""))
    complete_ids = F.substring(ids, 1, F.octet_length(ids) - F.octet_length(ids) % 4)
    df = tokens.withColumn("token_ids", complete_ids)
    return _replace(df, "token_ids", ranks_path, _Tokenizer.decode, "text string")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Like ``encode``, but also decode the ids into ``decoded`` to show encoding is lossless."""
    output_ddl = "token_ids binary, decoded string"
    return _with_n_tokens(
        _transform_text(docs, ranks_path, _Tokenizer.round_trip, output_ddl)
    )


def unpack_token_ids(token_ids: Column) -> Column:
    """Convert a binary column of packed token ids to an array column."""

    def read_token_id(_: Column, index: Column) -> Column:
        big_endian_bytes = (
            F.substring(token_ids, 4 * index + byte, 1) for byte in (4, 3, 2, 1)
        )
        return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, 10).cast("long")

    return F.transform(
        F.array_repeat(F.lit(0), F.shiftright(F.octet_length(token_ids), 2)),
        read_token_id,
    )


class _Tokenizer:
    """BPE encoder and decoder for Arrow columns. Each public method returns a list of columns."""

    def __init__(self, ranks: dict[bytes, int]):
        self._transducer = BpeTransducer(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._segments = pa.array([], pa.string())
        self._segment_ids = pa.array([], pa.binary())
        id_to_token = {rank: token for token, rank in ranks.items()}
        unk_token = "�".encode()
        self._tokens = pa.array(
            [id_to_token.get(rank, unk_token) for rank in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Split texts into cacheable segments and encode them. The splits are safe because a piece
        always starts at a space before a visible character and ends at a word's last letter.
        """
        data, text_offsets = get_bytes_and_offsets(texts)
        kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (kinds[:-1] == _SPACE) & (kinds[1:] >= _SIGN)
        is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _SIGN)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = get_bytes_and_offsets(
            self._encode_segments(binary_array(data, boundaries).view(pa.string()))
        )
        return [
            binary_array(ids, id_offsets[np.searchsorted(boundaries, text_offsets)])
        ]

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode segments, using the transducer only on cache misses. The cache never evicts."""
        n_cached = len(self._segments)
        dict_encoded = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        encode = self._transducer.encode
        split = self._split
        new_ids = [
            b"".join([encode(piece.encode()) for piece in split(segment)])
            for segment in dict_encoded.dictionary[n_cached:].to_numpy(
                zero_copy_only=False
            )
        ]
        ids = pa.concat_arrays([self._segment_ids, pa.array(new_ids, pa.binary())])
        if dict_encoded.dictionary.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._segments, self._segment_ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[n_cached:])

    def count(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.diff(get_bytes_and_offsets(*self.encode(texts))[1]) // 4)]

    def decode(self, token_ids: pa.Array) -> list[pa.Array]:
        packed, offsets = get_bytes_and_offsets(token_ids)
        ids = np.minimum(np.frombuffer(packed, "<u4"), len(self._tokens) - 1)
        data, token_offsets = get_bytes_and_offsets(self._tokens.take(ids))
        decoder, texts = Utf8StreamDecoder(), []
        for token_start, token_end in zip(offsets[:-1] // 4, offsets[1:] // 4):
            boundaries = [
                *token_offsets[token_start:token_end:_TOKENS_PER_FEED].tolist(),
                token_offsets[token_end],
            ]
            parts = [
                decoder.feed(data[start:stop])
                for start, stop in zip(boundaries, boundaries[1:])
            ]
            texts.append("".join(parts) + decoder.finish())
        return [pa.array(texts, pa.string())]

    def round_trip(self, texts: pa.Array) -> list[pa.Array]:
        [token_ids] = self.encode(texts)
        return [token_ids, *self.decode(token_ids)]


def _with_n_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", F.shiftright(F.octet_length("token_ids").cast("long"), 2)
    )


def _transform_text(
    docs: DataFrame, ranks_path: str, method: Callable, output_ddl: str
) -> DataFrame:
    df = docs.withColumn("text", F.make_valid_utf8(text_or_empty()))
    return _replace(df, "text", ranks_path, method, output_ddl)


def _replace(
    df: DataFrame, name: str, ranks_path: str, method: Callable, output_ddl: str
) -> DataFrame:
    """Apply a tokenizer method to column ``name`` and replace it with the resulting columns."""
    spark = df.sparkSession
    added_schema = StructType.fromDDL(output_ddl)
    ranks = parse_ranks(Location(spark, ranks_path).read_bytes())
    vocabulary = spark.sparkContext.broadcast({"ranks": ranks})
    df = df.drop(*added_schema.names)
    positional_df = with_positional_names(df, name)
    schema = StructType(positional_df.drop(name).schema.fields + added_schema.fields)
    map_fn = functools.partial(
        _apply_tokenizer, vocabulary, method, name, added_schema.names
    )
    return positional_df.mapInArrow(map_fn, schema).toDF(
        *df.drop(name).columns, *added_schema.names
    )


def _apply_tokenizer(
    vocabulary: Broadcast,
    method: Callable,
    name: str,
    new_names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcasts across tasks, so caching here preserves the arcs determinised so far.
    if "tokenizer" not in vocabulary.value:
        vocabulary.value["tokenizer"] = _Tokenizer(vocabulary.value["ranks"])
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        passthrough = chunk.drop_columns(name)
        new_columns = method(vocabulary.value["tokenizer"], chunk[name])
        yield pa.record_batch(
            passthrough.columns + new_columns, passthrough.column_names + new_names
        )
