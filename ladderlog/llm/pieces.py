"""SentencePiece encoding and decoding.

Texts are split into words at boundaries that no piece can span. The distinct words in each batch
are segmented in one Viterbi pass, using an Aho-Corasick automaton over the pieces (see `lattice`).

A unigram model scores a path by summing its pieces' log-probabilities. A BPE model has merge ranks
instead, which are not additive. However, BPE produces the unique path on which every pair of
adjacent pieces is reproduced when its characters are re-merged, so the same pass finds it by
allowing only those transitions. In both cases the ids match the model's intended tokenization.
"""

import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ladderlog.functions import ColumnOrName, to_column
from ladderlog.llm.columns import iter_chunks, map_chunks
from ladderlog.llm.lattice import Lattice

DEFAULT_MODEL = "piece_bpe_32k.model"
# The marker that represents a space inside a piece.
SPACE_MARK = "▁"

# Unigram models score an out-of-vocabulary character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10
# Longer words are too rare to benefit from vectorization and are segmented individually.
_SHORT_WORD_BYTES = 96
# UTF-8 continuation bytes never start a character.
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class Tokenizer:
    """Column functions for a unigram or BPE model, loaded from `TOKENIZER_DIR` by default.

    The model file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._vocabulary = _broadcast_vocabulary(spark, model)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids, without BOS/EOS. Null or empty text yields no ids.

        Out-of-vocabulary characters use byte fallback, or the unknown token if the model has no
        byte pieces.
        """
        get_vocab = self._vocabulary
        return map_chunks(
            text, lambda texts: get_vocab().encode_all(texts), "array<int>"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, or to null if the array is null.

        Null and out-of-range ids decode as the unknown token. This is the inverse of `encode`,
        except that the text stays normalized and each `SPACE_MARK` becomes a space.
        """
        get_vocab = self._vocabulary

        @F.arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(
                    get_vocab().decode, iter_chunks(batch, pc.list_value_length(batch))
                )

        return decode_batches(to_column(ids))

    def encode_and_verify(self, text: ColumnOrName) -> Column:
        """Return the encoded `ids` and a `round_trip` flag for whether they decode to the input.

        Doing both in one worker avoids transferring the ids between the JVM and Python twice.
        """
        get_vocab = self._vocabulary

        def encode_and_verify_chunk(texts: pa.Array) -> pa.Array:
            ids = get_vocab().encode_all(texts)
            round_trip = pc.equal(get_vocab().decode(ids), texts)
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        return map_chunks(
            text, encode_and_verify_chunk, "struct<ids array<int>, round_trip boolean>"
        )


class Vocabulary:
    """A SentencePiece vocabulary, compiled for use on executors."""

    def __init__(self, model_file: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        types = model.SentencePiece
        spec = model.trainer_spec
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )

        def get_ids(piece_type: int) -> dict[str, int]:
            return {
                entry.piece: i
                for i, entry in enumerate(model.pieces)
                if entry.type == piece_type
            }

        symbol_ids = get_ids(types.USER_DEFINED)
        byte_ids = get_ids(types.BYTE)
        self._scores = {
            piece: model.pieces[i].score for piece, i in get_ids(types.NORMAL).items()
        }
        self._ids = get_ids(types.NORMAL) | symbol_ids
        self._byte_ids = {int(name[1:-1], 16): i for name, i in byte_ids.items()}
        self._unknown_id = spec.unk_id
        self._alphabet = frozenset("".join(self._scores))
        self._normalize = SentencePieceProcessor(model_proto=model_file).normalize
        self._split = _WordSplitter(self._scores, symbol_ids).split
        self._symbols = frozenset(symbol_ids)

        if spec.model_type == spec.BPE:
            scores = dict.fromkeys([*self._scores, *self._alphabet], 0.0)
            can_follow = self._survive_merging
        else:
            unk_scores = dict.fromkeys(
                self._alphabet, min(self._scores.values()) - _UNKNOWN_PENALTY
            )
            scores = unk_scores | self._scores
            can_follow = None
        self._lattice = Lattice(
            list(map(str.encode, scores)), list(scores.values()), can_follow
        )
        self._pieces = ["", *scores]
        self._packed_pieces = pa.array([self._pack([piece]) for piece in self._pieces])

        surfaces = {
            i: piece.replace(SPACE_MARK, " ").encode() for piece, i in self._ids.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        surfaces[spec.unk_id] = spec.unk_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model.pieces))]
        )
        self._added_prefix = " " if model.normalizer_spec.add_dummy_prefix else ""

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all(pa.array([text])).flatten().to_numpy()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        offsets, words = self._split(
            [self._normalize(text).encode() for text in texts.to_pylist()]
        )
        words = words.dictionary_encode()
        packed = _concat_by_offsets(
            offsets, self._encode_words(words.dictionary).take(words.indices)
        )
        ids = list(map(self._unpack, packed.to_pylist()))
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        )
        ends = np.cumsum(pc.list_value_length(sequences).fill_null(0).to_numpy())
        joined = _concat_by_offsets(
            np.append(0, ends), self._surfaces.take(valid_ids)
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._added_prefix)
            for text in joined
        ]
        return pc.if_else(sequences.is_valid(), pa.array(texts, pa.string()), None)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word."""
        is_symbol = pc.is_in(words, pa.array(self._symbols, words.type))
        can_batch = pc.and_not(
            pc.less_equal(pc.binary_length(words), _SHORT_WORD_BYTES), is_symbol
        )
        batch_words = (
            pc.if_else(can_batch, words, b"").to_numpy(zero_copy_only=False).tolist()
        )
        offsets, pieces = self._lattice.best_paths(batch_words)
        packed = _concat_by_offsets(offsets, self._packed_pieces.take(pieces))
        no_path = pa.array(np.diff(offsets) == 0)
        fallbacks = [
            self._encode_word(word.decode())
            for word in words.filter(no_path).to_pylist()
        ]
        return pc.replace_with_mask(packed, no_path, pa.array(fallbacks, packed.type))

    def _encode_word(self, word: str) -> bytes:
        """Return packed ids for a user-defined symbol, long word or word with unknown characters."""
        if word in self._symbols:
            return self._pack([word])
        pieces = []
        for is_known, chars in groupby(word, self._alphabet.__contains__):
            if is_known:
                path = self._lattice.best_path("".join(chars).encode())
                pieces += map(self._pieces.__getitem__, path)
            else:
                pieces += chars
        return self._pack(pieces)

    def _pack(self, pieces: Iterable[str]) -> bytes:
        """Serialize piece ids to bytes, so a text's ids can be concatenated in one operation."""
        ids = array("i")
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._unknown_id)
        return ids.tobytes()

    def _unpack(self, packed: bytes) -> np.ndarray:
        ids = np.frombuffer(packed, np.int32)
        if self._byte_ids:
            return ids
        # Collapse consecutive unknown tokens into one.
        return ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]

    def _survive_merging(self, prev_idx: int, piece_idx: int) -> bool:
        """Check whether greedy BPE merging of two pieces' characters reproduces those pieces."""
        prev_piece = self._pieces[prev_idx]
        piece = self._pieces[piece_idx]
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([prev_piece, piece] if prev_piece else [piece])


class _WordSplitter:
    """Splits texts at character boundaries where the adjacent byte pair occurs in no piece.

    User-defined `symbols` are never split or merged, so each becomes a separate word.
    """

    def __init__(self, pieces: Iterable[str], symbols: Iterable[str]):
        self._separable = np.ones((256, 256), bool)
        self._separable[:, _CONTINUATION_BYTES] = False
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            self._separable[pair] = False
        longest_first = sorted(map(str.encode, symbols), key=len, reverse=True)
        self._symbols = b"|".join(map(re.escape, longest_first))

    def split(self, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Return the offsets delimiting each text's words, and a flat array of all words."""
        joined = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        byte_values = np.frombuffer(joined, np.uint8)
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = self._separable[byte_values[:-1], byte_values[1:]]
        is_boundary[bounds] = True
        if self._symbols:
            for text_offset, text in zip(bounds, texts):
                for match in re.finditer(self._symbols, text):
                    start, end = text_offset + match.span()
                    is_boundary[start:end] = False
                    is_boundary[[start, end]] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return word_offsets.searchsorted(bounds), words


def _concat_by_offsets(offsets: np.ndarray, parts: pa.Array) -> pa.Array:
    """Concatenate the binary `parts` between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


def _broadcast_vocabulary(
    spark: SparkSession, model_file: bytes
) -> Callable[[], Vocabulary]:
    """Broadcast the model and return a getter that lazily compiles its vocabulary.

    The vocabulary is cached in the broadcast value, which workers reuse across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"model_file": model_file})

    def get_vocab() -> Vocabulary:
        cache = broadcast.value
        if "vocabulary" not in cache:
            cache["vocabulary"] = Vocabulary(cache["model_file"])
        return cache["vocabulary"]

    return get_vocab
