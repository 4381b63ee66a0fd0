"""BPE encoding and decoding as column functions. Rows are processed within their partition, without a shuffle."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clearloom.llm.batches import share, slice_by_size, make_text_udf
from clearloom.llm.bpe.codec import Codec

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ENCODE_BATCH_BYTES = 4 * 2**20
_DECODE_BATCH_IDS = 2**18


class BpeTokenizer:
    """BPE tokenizer whose vocabulary is loaded on the driver and broadcast to executors.

    Args:
        path: Path to a ``tokenizers`` JSON file. Defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.codec = share(spark, Codec(vocab_path.read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to token IDs, including special tokens. Null or empty text returns ``[]``."""
        codec = self.codec
        encode_udf = make_text_udf(
            lambda texts: codec.value.encode(texts), "array<int>", ENCODE_BATCH_BYTES
        )
        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that uses the IDs.
        return encode_udf.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs, including special tokens. Null and unknown IDs are skipped; empty input returns ''."""
        codec = self.codec

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(
                    codec.value.decode,
                    slice_by_size(
                        batch, pc.list_value_length(batch), _DECODE_BATCH_IDS
                    ),
                )

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and then decode text, returning a struct of ``ids`` and ``decoded``.

        Both steps run in a single UDF, so each task needs one Python worker instead of two.
        """
        codec = self.codec

        def encode_decode(texts: pa.Array) -> pa.StructArray:
            ids = codec.value.encode(texts)
            decoded = map(
                codec.value.decode,
                slice_by_size(ids, pc.list_value_length(ids), _DECODE_BATCH_IDS),
            )
            return pa.StructArray.from_arrays(
                [ids, pa.concat_arrays(decoded)], ["ids", "decoded"]
            )

        return make_text_udf(
            encode_decode, "ids array<int>, decoded string", ENCODE_BATCH_BYTES
        ).asNondeterministic()(text)
