"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Encoding keeps a priority queue of adjacent symbol pairs and always merges the highest-scoring pair, the leftmost
on a tie. No merge can span two bytes that are never adjacent in any piece, so each Arrow batch is split into
segments at those boundaries and BPE runs once per distinct segment.

The sentencepiece library parses the model file, normalizes the text and validates the output. Every merged
segment, and the first text of every encoded or decoded batch, must match the library's result or the job fails.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import from_byte_buffer, to_byte_buffer, counts_to_offsets
from tallyhouse.llm.frames import sanitize_text, with_arrow_columns

MODEL_NAME = "piece_bpe_32k.model"
SPACE_SYMBOL = "▁"
OUTPUT_TYPES = {"ids": "array<int>", "packed_ids": "binary", "decoded": "string"}
# Appended to a model file, this protobuf field tells the normalizer to neither add nor remove spaces.
PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
MAX_CACHED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_LENGTH = 64
CONTINUATION_BYTES = range(0x80, 0xC0)
# Python's surrogateescape maps each invalid UTF-8 byte to one of these surrogates; the library emits U+FFFD for each.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def read_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model file, defaulting to `MODEL_NAME` in the $TOKENIZER_DIR directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_NAME)).read_bytes()


def encode_texts(
    docs: DataFrame, model_path: str | None = None, outputs: Sequence[str] = ("ids",)
) -> DataFrame:
    """Tokenize each `text` in full, with BOS and EOS tokens, and add the columns named in `outputs`.

    `ids` holds the token ids, `packed_ids` the same ids as little-endian 32-bit integers for a token file, and
    `decoded` the round-tripped text. Rows are not deduplicated. A null or empty text yields only BOS and EOS.
    """
    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return with_arrow_columns(
        docs,
        partial(_encode_batches, model=read_model(model_path), outputs=outputs),
        schema,
        sanitize_text(),
    )


def decode_ids(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null lists count as empty; null and out-of-vocabulary ids map to UNK."""
    decode = partial(_decode_batches, model=read_model(model_path))
    return with_arrow_columns(
        df, decode, "decoded string", F.col("ids").cast("array<long>")
    )


def build_byte_adjacency(pieces: Iterable[bytes]) -> np.ndarray:
    """Return a 256x256 boolean matrix marking the byte pairs that are adjacent in at least one piece."""
    data, offsets = to_byte_buffer(pa.array(pieces, pa.binary()))
    inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[inner_positions - 1], data[inner_positions]] = True
    return adjacency


def find_segment_offsets(
    data: np.ndarray, offsets: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the segment boundaries: the text `offsets` plus every position that no piece can span."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~adjacency[data[:-1], data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def merge_symbols(text: str, cost: dict[str, float]) -> list[str]:
    """Merge the characters of `text` into pieces, always taking the adjacent pair with the lowest `cost` first."""
    length = len(text)
    next_start = list(range(1, length + 2))
    prev_start = list(range(-1, length))
    heap = [
        (cost[pair], pos, pos + 1, pos + 2)
        for pos in range(length - 1)
        if (pair := text[pos : pos + 2]) in cost
    ]
    heapify(heap)
    while heap:
        _, start, middle, stop = heappop(heap)
        if next_start[start] != middle or next_start[middle] != stop:
            continue
        next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
        if start and (piece := text[prev_start[start] : stop]) in cost:
            heappush(heap, (cost[piece], prev_start[start], start, stop))
        if stop < length and (piece := text[start : next_start[stop]]) in cost:
            heappush(heap, (cost[piece], start, stop, next_start[stop]))
    return [text[start:stop] for start, stop in zip(range(length), next_start) if stop]


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece vocabulary."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.bare_library = SentencePieceProcessor(
            model_proto=model + PRESERVE_WHITESPACE_SPEC
        )
        self.ids = {}
        self.cost = {}
        self.byte_ids = {}
        self.cache = {}
        surfaces = []
        pieces = processor.id_to_piece(list(range(len(processor))))
        for piece_id, piece in enumerate(pieces):
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece], self.cost[piece] = (piece_id,), -processor.get_score(
                    piece_id
                )
                surfaces.append(piece.replace(SPACE_SYMBOL, " ").encode())
        if len(self.byte_ids) != 256:
            raise ValueError("The vocabulary has no byte fallback")
        self.joinable = build_byte_adjacency([piece.encode() for piece in self.ids])
        self.joinable[:, CONTINUATION_BYTES] = True
        self.silent = np.array([not surface for surface in surfaces])
        # The second half of `self.surfaces` holds each piece's start-of-text form, without any dummy prefix space.
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_SYMBOL)
        initial_surfaces = [
            text[1:] if adds_dummy_prefix and piece[0] == SPACE_SYMBOL else text
            for piece, text in zip(pieces, surfaces)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def _stretch_ids(self, segment: str) -> list[int]:
        ids = []
        for symbol in merge_symbols(segment, self.cost):
            ids += self.ids.get(symbol) or [
                self.byte_ids[byte] for byte in symbol.encode()
            ]
        return ids

    def _packed_ids(self, segments: list[str]) -> list[bytes]:
        """Return the token ids of each distinct segment, packed as 32-bit integers."""
        uncached = [segment for segment in segments if segment not in self.cache]
        encoded = [self._stretch_ids(segment) for segment in uncached]
        if uncached and encoded != self.bare_library.encode(uncached, num_threads=1):
            raise ValueError(
                "Merging disagrees with the sentencepiece library; is this a merge-type vocabulary?"
            )
        new_entries = {
            segment: np.array(ids, np.int32).tobytes()
            for segment, ids in zip(uncached, encoded)
        }
        packed = [
            self.cache.get(segment) or new_entries[segment] for segment in segments
        ]
        if len(self.cache) < MAX_CACHED_SEGMENTS:
            self.cache.update(
                item
                for item in new_entries.items()
                if len(item[0]) <= MAX_CACHED_SEGMENT_LENGTH
            )
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(
            pa.array(
                [self.library.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        )
        segment_offsets = find_segment_offsets(data, offsets, self.joinable)
        segments = from_byte_buffer(data, segment_offsets).dictionary_encode()
        packed = pa.array(
            self._packed_ids(segments.dictionary.to_pylist()), pa.large_binary()
        )
        ids, byte_offsets = to_byte_buffer(packed.take(segments.indices))
        row_offsets = byte_offsets[np.searchsorted(segment_offsets, offsets)] // 4
        special_ids = np.tile(
            [self.library.bos_id(), self.library.eos_id()], len(texts)
        )
        ids = np.insert(
            ids.view(np.int32), np.repeat(row_offsets, 2)[1:-1], special_ids
        )
        encoded = pa.ListArray.from_arrays(
            row_offsets + 2 * np.arange(len(row_offsets)), ids
        )
        if len(texts) and encoded[0].as_py() != self.library.encode(
            texts[0].as_py(), add_bos=True, add_eos=True
        ):
            raise ValueError("Encoding disagrees with the sentencepiece library")
        return encoded

    def decode(self, id_lists: pa.Array) -> pa.Array:
        row_offsets = counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(self.silent)), self.library.unk_id(), ids
        )
        nonempty_positions = np.append(np.flatnonzero(~self.silent[ids]), len(ids))
        first_nonempty = nonempty_positions[
            np.searchsorted(nonempty_positions, row_offsets[:-1])
        ]
        surface_ids = ids.copy()
        # A UTF-8 sequence cannot span a control token, so map a continuation byte after one to the invalid byte 0xFF.
        after_control = np.flatnonzero(self.silent[ids[:-1]]) + 1
        continuation_ids = [self.byte_ids[byte] for byte in CONTINUATION_BYTES]
        surface_ids[after_control[np.isin(ids[after_control], continuation_ids)]] = (
            self.byte_ids[0xFF]
        )
        surface_ids[first_nonempty[first_nonempty < row_offsets[1:]]] += len(
            self.silent
        )
        data, byte_offsets = to_byte_buffer(self.surfaces.take(surface_ids))
        text_offsets, data = byte_offsets[row_offsets].tolist(), data.tobytes()
        texts = [
            _decode_utf8_lossy(data[start:stop])
            for start, stop in zip(text_offsets, text_offsets[1:])
        ]
        if (
            texts
            and texts[0]
            != self.library.decode([ids[: row_offsets[1]].tolist()], num_threads=1)[0]
        ):
            raise ValueError("Decoding disagrees with the sentencepiece library")
        return pa.array(texts, pa.string())


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )


def _pack_ids(ids: pa.Array) -> pa.Array:
    buffers = ids.offsets.to_numpy() * 4, ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def _encode_batches(
    batches: Iterable[pa.Array], model: bytes, outputs: Sequence[str]
) -> Iterator[pa.Array]:
    codec = PieceCodec(model)
    converters = {
        "ids": lambda ids: ids,
        "packed_ids": _pack_ids,
        "decoded": codec.decode,
    }
    for texts in batches:
        ids = codec.encode(texts)
        yield pa.StructArray.from_arrays(
            [converters[name](ids) for name in outputs], list(outputs)
        )


def _decode_batches(batches: Iterable[pa.Array], model: bytes) -> Iterator[pa.Array]:
    codec = PieceCodec(model)
    for ids in batches:
        yield pa.StructArray.from_arrays([codec.decode(ids)], ["decoded"])
