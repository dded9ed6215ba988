"""Encode and decode text with a SentencePiece BPE model, matching the SentencePiece library exactly.

A merge cannot span two characters that are never adjacent in any piece. Each task splits a batch of
texts at all such boundaries, encodes each distinct segment once by backtracking, and gathers the ids
with Arrow. There is no shuffle, and only the vocabulary is broadcast.
"""

import re
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from playtally.functions.parsing import pushdown_barrier
from playtally.llm.backtracking import BacktrackingEncoder
from playtally.llm.columns import unique_column_name
from playtally.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    parse_model,
)
from playtally.llm.tasks import slice_by_size, prepare_executors, make_text_udf

PACKED_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**20
_CHUNK_IDS = 2**18
_REMEMBERED_SEGMENTS = 2**19
_MAX_CACHED_LENGTH = 32
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame, model_file: str | PathLike, add_bos_eos: bool = True
) -> DataFrame:
    """Tokenize `text` into a `piece_ids` column, adding BOS and EOS ids if `add_bos_eos` is set.

    Null text is treated as empty, and empty text produces no ids besides BOS and EOS. Text is never
    truncated. Merge ties go to the leftmost pair, out-of-vocabulary characters fall back to UTF-8 bytes,
    and special token names are encoded as ordinary text. Duplicate rows are preserved, and empty input
    gives empty output. An existing `piece_ids` column is replaced; all other columns are kept.
    """
    spark = docs.sparkSession
    temp_col = unique_column_name(docs, "encoded")
    codec = _broadcast_codec(spark, model_file)
    encode_udf = make_text_udf(
        spark,
        lambda texts: codec.value.encode(texts, add_bos_eos),
        "array<int>",
        _CHUNK_BYTES,
    )
    return (
        docs.select("*", pushdown_barrier(**{temp_col: encode_udf("text")}))
        .withColumn("piece_ids", col(temp_col))
        .drop(temp_col)
    )


def round_trip_texts(
    docs: DataFrame, model_file: str | PathLike, add_bos_eos: bool = True
) -> DataFrame:
    """Encode and then decode `text` in one Python worker, adding `piece_ids` (packed for training) and `decoded`.

    Ids are packed into bytes as unsigned little-endian 32-bit integers. If `decoded` differs from `text`,
    the model is lossy for that text. Edge cases are handled as in `encode_texts` and `decode_ids`.
    Existing `piece_ids` and `decoded` columns are replaced.
    """
    codec = _broadcast_codec(docs.sparkSession, model_file)

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = codec.value.encode(texts, add_bos_eos)
        return _pack_ids(ids), codec.value.decode(ids)

    result = make_text_udf(
        docs.sparkSession, round_trip, "piece_ids binary, decoded string", _CHUNK_BYTES
    )("text")
    return docs.withColumns({name: result[name] for name in ("piece_ids", "decoded")})


def decode_ids(rows: DataFrame, model_file: str | PathLike) -> DataFrame:
    """Decode `piece_ids` (arrays or packed bytes) into a `decoded` column. The ids need not come from an encoder.

    Null and empty arrays decode to an empty string, and long ones are never truncated. BOS and EOS ids
    produce no text. Null, out-of-range and truncated ids decode as the unknown piece, and each invalid
    UTF-8 byte as U+FFFD. Duplicate rows are preserved, and empty input gives empty output. An existing
    `decoded` column is replaced; all other columns are kept.
    """
    codec = _broadcast_codec(rows.sparkSession, model_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        ids = _unpack_ids(ids) if ids.type in (pa.binary(), pa.large_binary()) else ids
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                codec.value.decode(ids[chunk])
                for chunk in slice_by_size(sizes + 1, _CHUNK_IDS)
            ]
        )

    return rows.withColumn("decoded", decode("piece_ids"))


def _broadcast_codec(spark: SparkSession, model_file: str | PathLike) -> Broadcast:
    prepare_executors(spark)
    return spark.sparkContext.broadcast(
        PieceCodec(parse_model(Path(model_file).read_bytes()))
    )


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays. Lookup tables are built lazily in the process that uses them."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._ids = {
            model.pieces[piece_id]: piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == NORMAL
        }
        if not self._ids.keys() >= set("".join(self._ids)):
            raise ValueError(
                "cannot use a model whose pieces hold characters that are no pieces"
            )

    def encode(self, texts: pa.Array, add_bos_eos: bool = True) -> pa.ListArray:
        prefix = " " * self.model.leading_space
        prefixed_texts = [prefix + text if text else "" for text in texts.to_pylist()]
        text_starts = np.cumsum([0, *map(len, prefixed_texts)])
        segment_starts, segments = self._segments(
            "".join(prefixed_texts).replace(" ", SPACE_MARK), text_starts
        )
        dict_encoded = segments.dictionary_encode()
        encodings = pa.array(
            list(map(self._encodings.__getitem__, dict_encoded.dictionary.to_pylist())),
            pa.large_binary(),
        )
        byte_offsets, data = _get_offsets_and_data(encodings.take(dict_encoded.indices))

        ids = np.frombuffer(data, np.int32)
        offsets = (
            byte_offsets[np.searchsorted(segment_starts, text_starts)] // ids.itemsize
        )
        if add_bos_eos:
            bos_eos_ids = np.tile([self.model.begin_id, self.model.end_id], len(texts))
            ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
            offsets = offsets + 2 * np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        surfaces, kinds, is_continuation = self._surfaces
        unknown_id = self.model.kinds.index(UNKNOWN)
        vocab_size = len(kinds)
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_pylist()]
        )
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id)

        is_control = kinds[ids] == CONTROL
        # A BOS or EOS id emits no bytes, but still terminates any UTF-8 sequence it interrupts.
        ids[1:][is_control[:-1] & is_continuation[ids[1:]]] = 2 * vocab_size
        non_control_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_piece_idx = non_control_idx[
            np.searchsorted(non_control_idx, offsets[:-1])
        ]
        first_piece_idx = first_piece_idx[first_piece_idx < offsets[1:]]
        ids[first_piece_idx] = np.minimum(
            ids[first_piece_idx] + vocab_size, 2 * vocab_size
        )

        byte_offsets, data = _get_offsets_and_data(surfaces.take(ids))
        return pa.array(
            [
                _decode_utf8(data[start:end])
                for start, end in pairwise(byte_offsets[offsets].tolist())
            ],
            pa.string(),
        )

    def _segments(
        self, text: str, text_starts: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Split `text` at boundaries that no merge can cross. Return the character offsets and the segments."""
        char_index, adjacency = self._neighbours
        char_ids = char_index.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )
        is_boundary = np.ones(len(text) + 1, bool)
        is_boundary[1:-1] = ~adjacency.ravel().take(
            char_ids[:-1] * len(adjacency) + char_ids[1:]
        )
        is_boundary[text_starts] = True
        segment_starts = np.flatnonzero(is_boundary)
        data = text.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        )
        buffers = [None, pa.py_buffer(byte_offsets[segment_starts]), pa.py_buffer(data)]
        return segment_starts, pa.Array.from_buffers(
            pa.large_string(), len(segment_starts) - 1, buffers
        )

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """An index for each code point (0 if it never merges) and an adjacency matrix of the character bigrams in pieces."""
        pairs = np.array(
            [*{pair for text in self._ids for pair in pairwise(map(ord, text))}],
            np.int64,
        ).reshape(-1, 2)
        mergeable_chars = np.unique(pairs)
        char_index = np.zeros(mergeable_chars.max(initial=0) + 2, np.int64)
        char_index[mergeable_chars] = np.arange(1, len(mergeable_chars) + 1)
        adjacency = np.zeros((len(mergeable_chars) + 1,) * 2, bool)
        adjacency[*char_index[pairs].T] = True
        return char_index, adjacency

    @cached_property
    def _encodings(self) -> "_Remembered":
        encoder = BacktrackingEncoder(self._ids, self.model.scores)
        byte_ids = self.model.byte_ids()

        def encode_segment(segment: str) -> bytes:
            ids = (
                encoder.encode(segment)
                if segment[0] in self._ids
                else [byte_ids[byte] for byte in segment.encode()]
            )
            return array("i", ids).tobytes()

        return _Remembered(encode_segment)

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Decoding tables: surface forms, piece types and a mask of the pieces that are UTF-8 continuation bytes.

        The surface table holds each piece's bytes, then each piece's start-of-text form, then an invalid UTF-8 sentinel.
        """
        model = self.model
        byte_values = {
            piece_id: bytes([byte]) for byte, piece_id in model.byte_ids().items()
        }

        def decode_piece(piece_id: int, prefix: str) -> bytes:
            if (kind := model.kinds[piece_id]) == NORMAL:
                return (
                    model.pieces[piece_id]
                    .removeprefix(prefix)
                    .replace(SPACE_MARK, " ")
                    .encode()
                )
            return {
                BYTE: byte_values.get(piece_id),
                UNKNOWN: model.unknown_text.encode(),
                CONTROL: b"",
            }[kind]

        piece_ids = range(len(model.pieces))
        surfaces = [
            decode_piece(piece_id, prefix)
            for prefix in ("", SPACE_MARK * model.leading_space)
            for piece_id in piece_ids
        ]
        is_continuation = np.array(
            [
                b"\x80" <= byte_values.get(piece_id, b"") < b"\xc0"
                for piece_id in piece_ids
            ]
        )
        return (
            pa.array([*surfaces, b"\xff"], pa.large_binary()),
            np.array(model.kinds, np.int8),
            is_continuation,
        )


class _Remembered(dict):
    """Cache of short segments' encodings. Evicts the newest quarter when full, since frequent segments appear early."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, segment: str) -> bytes:
        result = self._compute(segment)
        if len(self) >= _REMEMBERED_SEGMENTS:
            for _ in range(len(self) // 4):
                self.popitem()
        if len(segment) <= _MAX_CACHED_LENGTH:
            self[segment] = result
        return result


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    byte_offsets = id_lists.offsets.to_numpy() * PACKED_ID_DTYPE.itemsize
    data = id_lists.values.to_numpy().astype(PACKED_ID_DTYPE)
    return pa.Array.from_buffers(
        pa.binary(),
        len(id_lists),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def _unpack_ids(packed: pa.Array) -> pa.Array:
    """Unpack binary values into id lists, padding a truncated trailing id to an out-of-range value."""
    rows = [
        row + b"\xff" * (-len(row) % PACKED_ID_DTYPE.itemsize)
        for row in packed.fill_null(b"").to_pylist()
    ]
    offsets = np.cumsum([0, *map(len, rows)]) // PACKED_ID_DTYPE.itemsize
    return pa.LargeListArray.from_arrays(
        offsets, np.frombuffer(b"".join(rows), PACKED_ID_DTYPE)
    )


def _get_offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, memoryview]:
    """Return the byte offsets and data buffer of a newly built (unsliced) array."""
    _, offsets_buffer, data = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return byte_offsets, memoryview(data)[: byte_offsets[-1]]


def _decode_utf8(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", str(data, "utf-8", "surrogateescape"))
