"""SentencePiece encoding and decoding, with the same results as the sentencepiece library.

Both are column functions, so tokenising a corpus needs no shuffle. The model file is size-checked,
read through Spark and broadcast. See :mod:`kerbstone.llm.prefix_table` for the algorithm.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.arrays import lengths_to_offsets, iter_row_chunks
from kerbstone.llm.piece_model import SPACE_MARK, PieceModel
from kerbstone.llm.prefix_table import PrefixTable, prune_unreachable_pieces
from kerbstone.llm.shipping import broadcast_serialised_model, serialise_model
from kerbstone.llm.texts import to_binary_array, text_udf, to_utf8_buffers
from kerbstone.toolkit.files import escape_glob, size_in_bytes

MAX_MODEL_BYTES = 32 * 2**20

# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 4 * 2**20
_CHUNK_IDS = 2**20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.string()})


class Tokenizer:
    """Column functions for a BPE model with byte fallback, loaded from any Spark-readable path.

    Null text is encoded like an empty string, producing only the requested BOS/EOS tokens. Invalid
    UTF-8 bytes are treated as U+FFFD. Rows are processed independently, so duplicates and other
    columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        if size_in_bytes(spark, model_path) > MAX_MODEL_BYTES:
            raise ValueError(f"{model_path} is too large to be a SentencePiece model")
        content = (
            spark.read.format("binaryFile")
            .load(escape_glob(model_path))
            .first()
            .content
        )
        self._model = broadcast_serialised_model(
            spark,
            serialise_model(prune_unreachable_pieces(PieceModel.parse(bytes(content)))),
        )

    def encode(
        self, text: Column | str, begin: bool = False, end: bool = False
    ) -> Column:
        """Encode text as token ids, optionally adding BOS (``begin``) and EOS (``end``) tokens."""
        get_model = self._model
        special_ids = self._marks(begin, end)
        encode = text_udf(
            _TOKEN_IDS_TYPE, lambda: Encoder(get_model(), *special_ids), _CHUNK_BYTES
        )
        return encode(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null arrays and ids produce no text; unknown ids raise."""
        get_model = self._model

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(get_model())
            for id_lists in batches:
                for rows in iter_row_chunks(_list_offsets(id_lists), _CHUNK_IDS):
                    yield decoder(id_lists[rows])

        return decode(F.array_compact(ids))

    def round_trip(
        self, text: Column | str, begin: bool = False, end: bool = False
    ) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        get_model = self._model
        special_ids = self._marks(begin, end)

        def build_round_trip_fn() -> Callable[[pa.Array], pa.Array]:
            encoder = Encoder(get_model(), *special_ids)
            decoder = Decoder(get_model())

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encoder(texts)
                return pa.StructArray.from_arrays(
                    [ids, decoder(ids)], fields=list(_ROUND_TRIP_TYPE)
                )

            return encode_and_decode

        return text_udf(_ROUND_TRIP_TYPE, build_round_trip_fn, _CHUNK_BYTES)(
            F.make_valid_utf8(text)
        )

    def _marks(self, begin: bool, end: bool) -> tuple[list[int], list[int]]:
        model = self._model()
        bos_ids = [model.begin_id] * begin
        eos_ids = [model.end_id] * end
        if None in bos_ids + eos_ids:
            raise ValueError("The model has no id for the requested mark")
        return bos_ids, eos_ids


class Encoder:
    """Encodes a chunk of texts as token id lists, prepending ``before`` and appending ``after``."""

    def __init__(self, model: PieceModel, before: list[int], after: list[int]):
        self.table = PrefixTable(model)
        self.leading_space = " " * model.adds_leading_space
        self.before, self.after = before, after

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed_texts = pc.binary_join_element_wise("", texts, self.leading_space)
        data, byte_offsets = to_utf8_buffers(
            pc.if_else(pc.equal(texts, ""), "", prefixed_texts)
        )

        is_space = data == ord(" ")
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_boundary[byte_offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = self.table.encode(*to_utf8_buffers(words.dictionary))
        encoded = pa.ListArray.from_arrays(id_offsets, ids).take(words.indices)
        row_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, byte_offsets)
        ]
        return self._marked(encoded.values.to_numpy(), row_offsets)

    def _marked(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if special_ids := self.before + self.after:
            positions = [offsets[:-1]] * len(self.before) + [offsets[1:]] * len(
                self.after
            )
            ids = np.insert(
                ids,
                np.stack(positions, axis=1).ravel(),
                special_ids * (len(offsets) - 1),
            )
        return pa.ListArray.from_arrays(
            offsets + len(special_ids) * np.arange(len(offsets)), ids
        )


class Decoder:
    """Decodes a chunk of token id lists to text."""

    def __init__(self, model: PieceModel):
        self.vocabulary_size = len(model.surfaces)
        # The second half of the lookup table holds each piece's start-of-text form.
        initial_surfaces = [
            surface.removeprefix(
                b" " * (model.adds_leading_space and piece_id in model.scores)
            )
            for piece_id, surface in enumerate(model.surfaces)
        ]
        self.surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        self.is_visible = np.array([bool(surface) for surface in model.surfaces])

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype(np.int64)
        offsets = _list_offsets(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.vocabulary_size:
            raise ValueError("An id is outside the model's vocabulary")
        is_visible = self.is_visible[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self.vocabulary_size

        surfaces = self.surfaces.take(ids)
        data, byte_offsets = to_utf8_buffers(surfaces)
        control_offsets = byte_offsets[:-1][~is_visible]
        splits_character = (
            data[control_offsets[control_offsets < len(data)]] & 0xC0 == 0x80
        ).any()
        if not splits_character:
            with suppress(pa.ArrowInvalid):
                return to_binary_array(data, byte_offsets[offsets]).cast(pa.string())
        rows = map(slice, offsets[:-1], offsets[1:])
        return pa.array(
            [_decode_with_replacement(surfaces[row].to_pylist()) for row in rows],
            pa.string(),
        )


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy())


def _decode_with_replacement(surfaces: list[bytes]) -> str:
    """Concatenate and decode pieces, replacing each invalid UTF-8 byte with U+FFFD."""
    runs = (b"".join(run) for _, run in groupby(surfaces, bool))
    escaped = "".join(run.decode(errors="surrogateescape") for run in runs)
    return re.sub(r"[\udc80-\udcff]", "�", escaped)
