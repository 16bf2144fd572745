"""SentencePiece tokenization with source byte offsets for every token.

`model_path` is a local file on the driver and defaults to `piece_bpe_32k.model` in
`$TOKENIZER_DIR`. The model is sent to executors in the task closure. No shuffle is required.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditmart.llm.piece_model import PieceModel
from creditmart.llm.words import text_slices

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger slices have a higher fraction of duplicate words, which only need to be tokenized once.
SLICE_BYTES = 4 << 20


def encode(
    docs: DataFrame, model_path: str | None = None, add_ends: bool = True
) -> DataFrame:
    """Tokenize `docs`, returning `doc_id`, SentencePiece token `ids` and byte `offsets` per row.

    Token `i` spans the UTF-8 bytes `offsets[i]:offsets[i + 1]`. If a character is split into several
    tokens, its bytes are assigned to the last one. `add_ends` adds the model's BOS and EOS tokens,
    which have empty spans.

    Null text is treated as empty, and invalid UTF-8 is first converted to replacement characters.
    Rows are encoded independently, regardless of `doc_id`. Other columns are ignored, and empty
    input produces empty output.
    """

    def encode_batch(model: PieceModel, texts: pa.Array) -> Iterator[list[tuple]]:
        for text_slice in text_slices(texts, SLICE_BYTES):
            yield list(model.encode(texts[text_slice], add_ends))

    output_ddl = "ids array<int>, offsets array<int>"
    return _map_column(
        docs, make_valid_utf8("text"), model_path, encode_batch, output_ddl
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. Null IDs are skipped."""

    def decode_batch(model: PieceModel, id_lists: pa.Array) -> Iterator[list[tuple]]:
        non_null_id_lists = (
            ids.values.drop_null().to_pylist() if ids.is_valid else []
            for ids in id_lists
        )
        yield [(model.decode(ids),) for ids in non_null_id_lists]

    return _map_column(encoded_df, col("ids"), model_path, decode_batch, "text string")


def encode_and_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Round-trip each text through the tokenizer in one pass to audit the model's input.

    Returns `doc_id`, `packed_ids` (little-endian uint32, the format used by training shards),
    `offsets` and the `decoded` text.
    """

    def round_trip_batch(model: PieceModel, texts: pa.Array) -> Iterator[list[tuple]]:
        for text_slice in text_slices(texts, SLICE_BYTES):
            yield [
                (ids.astype("<u4").tobytes(), offsets, model.decode(ids.tolist()))
                for ids, offsets in model.encode(texts[text_slice], add_ends=True)
            ]

    output_ddl = "packed_ids binary, offsets array<int>, decoded string"
    return _map_column(
        docs, make_valid_utf8("text"), model_path, round_trip_batch, output_ddl
    )


def _map_column(
    df: DataFrame,
    column: Column,
    model_path: str | None,
    batch_fn: Callable[[PieceModel, pa.Array], Iterable[Sequence[tuple]]],
    output_ddl: str,
) -> DataFrame:
    """Apply `batch_fn` to `column`, returning `doc_id` and the columns in `output_ddl`.

    `batch_fn` is called once per Arrow batch and yields its output rows in chunks.
    """
    model_proto = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    input_df = df.select("doc_id", column)
    schema = StructType([input_df.schema[0], *StructType.fromDDL(output_ddl)])
    arrow_types = to_arrow_schema(schema).types[1:]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            model = model or PieceModel(model_proto)
            row_offset = 0
            for chunk in filter(None, batch_fn(model, batch.column(1))):
                doc_ids = batch.column(0).slice(row_offset, len(chunk))
                yield pa.record_batch(
                    [doc_ids, *map(pa.array, zip(*chunk), arrow_types)], schema.names
                )
                row_offset += len(chunk)

    return input_df.mapInArrow(process_partition, schema)
