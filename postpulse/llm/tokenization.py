"""SentencePiece encoding and decoding as column expressions, backed by a compiled, broadcast transducer."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnotnull, isnull, when

from postpulse.llm.batches import (
    SLICE_BYTES,
    as_strings,
    map_texts,
    slice_by_size,
    with_struct_fields,
)
from postpulse.llm.transducer import Transducer
from postpulse.operators.joins import BROADCAST_BYTES

DEFAULT_MODEL = "piece_bpe_32k.model"


class Tokenizer:
    """SentencePiece tokenizer loaded from `model_path`, which defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    The model is read on the driver and its compiled tables are broadcast, so executors do not need the file.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        if model_path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Pass the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if path.stat().st_size > BROADCAST_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        self._tables = spark.sparkContext.broadcast(
            vars(Transducer.compile(path.read_bytes()))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as piece ids, without BOS or EOS. Null stays null; empty text gives an empty array.

        Ties between equal-cost paths go to the longest final piece. Invalid UTF-8 bytes are read as
        U+FFFD. A text that the model's character map removes entirely is treated as empty.
        """
        ids = map_texts(
            lambda texts: self._transducer.encode(as_strings(texts)), "array<int>", text
        )
        return when(isnotnull(text), ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of piece ids to text. Null stays null.

        The result is the normalised form of the encoded text, so a literal U+2581 becomes a space. Null
        ids and control pieces are skipped, invalid UTF-8 bytes become U+FFFD, and an id outside the
        vocabulary raises an error.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            chunks = slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4
            )
            return pa.concat_arrays(
                [
                    as_strings(self._transducer.decode(id_lists[chunk]))
                    for chunk in chunks
                ]
            )

        return when(isnotnull(ids), arrow_udf(decode_batch, "string")(ids))

    def with_ids(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `ids`, their count `n_tokens`, and `round_trip`, which flags whether they decode to the original text.

        Existing columns with these names are replaced. All three are null for null text. Encoding and
        decoding run in a single pass.
        """

        def encode_and_verify(texts: pa.Array, null_mask: pa.Array) -> pa.Array:
            ids = self._transducer.encode(as_strings(texts))
            fields = [
                ids,
                ids.value_lengths(),
                pc.equal(self._transducer.decode(ids), texts),
            ]
            return pa.StructArray.from_arrays(
                fields, ["ids", "n_tokens", "round_trip"], mask=null_mask
            )

        encoded = map_texts(
            encode_and_verify,
            "ids array<int>, n_tokens int, round_trip boolean",
            text,
            isnull(text),
        )
        return with_struct_fields(docs, encoded)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(**self._tables.value)
