"""Token counts for budgeting a training run and finding texts that exceed a context window."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialtide.llm.corpus import read_corpus, text_or_empty
from dialtide.llm.encoding import ENCODING_BATCH_BYTES, tokenizer_path, worker_encoder
from dialtide.llm.tasks import ColumnBatch, map_batches


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using the ``tokenizer`` vocab file.

    Texts are encoded in batches balanced by bytes and split at safe boundaries, so one very long
    text costs no more than many short ones. Python workers return only counts, and there is no
    shuffle.

    Null and empty texts have zero bytes and tokens. Rows are processed independently, so duplicate
    rows and null ids are preserved, and empty input returns no rows. Other columns are ignored.
    """

    def compute_lengths(batch: pa.RecordBatch) -> ColumnBatch:
        texts = batch["text"]
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": worker_encoder(tokenizer).count(texts),
        }

    return map_batches(
        docs.select("doc_id", text_or_empty()),
        compute_lengths,
        "doc_id long, n_bytes long, n_tokens long",
        batch_bytes=ENCODING_BATCH_BYTES,
    )


def document_token_counts(
    spark: SparkSession, source: str, *, tokenizer: str | None = None, limit: int = 4096
) -> DataFrame:
    """Return each document's byte and token counts, with an ``over_limit`` flag."""
    tokenizer = tokenizer or tokenizer_path("piece_bpe_32k.model")
    counts = count_tokens(read_corpus(spark, source), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)
