"""Token counts of whole texts, without building their ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.pieces import WORD_LEVEL, piece_table, tokenizer_path

LIMIT = 2048


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Tokens and UTF-8 bytes of every document under a tokenizer file, and whether it passes `limit`.

    Each distinct pre-token of a task is split into pieces once; a document's count is the sum of
    its pre-token frequencies times their piece counts. Null counts as the empty text, which has
    no tokens. Works in the scan's own tasks, without a shuffle.
    """
    path = path or tokenizer_path(WORD_LEVEL)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(path)
        for batch in tb.blocks(batches):
            counts = pa.array(table.text_counts(batch["text"]), pa.int64())
            sizes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, counts, pc.greater(counts, limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
