"""Stores token ids in Parquet list columns, with a layout that supports data skipping."""

import zlib
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id

from dialtide.llm.corpus import corpus_size, document_texts, read_corpus
from dialtide.llm.encoding import ENCODING_BATCH_BYTES, tokenizer_path, worker_encoder
from dialtide.llm.tasks import ColumnBatch, map_batches
from dialtide.operators.ranking import exclusive_running_total
from dialtide.session import make_unique_path, get_shuffle_partitions, write_table

_TOKENS_SCHEMA = "doc_id long, shard int, n_tokens long, token_ids array<int>"
_OFFSETS_SCHEMA = "doc_id long, start long, n_tokens long"


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding and size settings. Row groups and pages are the units a reader can skip.

    Dictionary encoding suits text, whose ids are unordered and come from a small vocabulary. Delta
    encoding suits ids that lie close to their neighbours; it is always used for the other columns.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 256 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256

    def writer_options(self) -> dict[str, object]:
        """Return options for Spark's Parquet writer, which adds page indexes automatically."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}.")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Document lengths vary widely, so the writer must check the page size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in ``folder`` as one token stream, in ascending ``doc_id`` order.

    ``tokens`` holds a list of ids per document, one file per shard. ``offsets`` holds each
    document's offset in the stream; it is written last, so it also marks the store as complete.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: str,
        end_id: int,
        layout: ParquetLayout = ParquetLayout(),
    ) -> "TokenStore":
        """Encode each document, append ``end_id``, and write the result to a new ``folder``.

        A null or empty text is encoded as just ``end_id``, and a very long text is still a single
        list. Empty input produces an empty store. See :mod:`dialtide.llm.corpus` for the handling
        of document ids and other columns.
        """
        spark = docs.sparkSession
        texts = document_texts(docs)
        num_shards = max(
            get_shuffle_partitions(spark),
            corpus_size(texts)[1] // layout.shard_text_bytes,
        )

        def encode(batch: pa.RecordBatch) -> ColumnBatch:
            token_ids = worker_encoder(tokenizer).encode(batch["text"], end_id)
            return {"n_tokens": token_ids.value_lengths(), "token_ids": token_ids}

        # Sort before encoding, because sampling the range bounds evaluates the input a second time.
        sorted_texts = (
            texts.repartitionByRange(num_shards, "doc_id")
            .sortWithinPartitions("doc_id")
            .withColumn("shard", spark_partition_id())
        )
        encoded = map_batches(
            sorted_texts, encode, _TOKENS_SCHEMA, batch_bytes=ENCODING_BATCH_BYTES
        )
        tokens = write_table(encoded, f"{folder}/tokens", layout.writer_options())
        lengths = tokens.drop("token_ids")
        offsets = exclusive_running_total(
            lengths, [], "doc_id", "n_tokens", col("shard"), "start"
        )
        write_table(
            offsets.drop("shard").sortWithinPartitions("doc_id"), f"{folder}/offsets"
        )
        return cls(spark, folder)

    def offsets(self) -> DataFrame:
        """Return ``doc_id``, stream offset ``start`` and ``n_tokens`` without reading token ids."""
        return self.spark.read.schema(_OFFSETS_SCHEMA).parquet(f"{self.folder}/offsets")

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``token_ids``. Filters on ``doc_id`` skip row groups and pages."""
        tokens = self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")
        return tokens.select("doc_id", "token_ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``token_ids`` for the stream range ``[start, stop)``."""
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        overlapping_docs = self.offsets().filter((col("start") < stop) & (length > 0))
        min_doc_id, max_doc_id = overlapping_docs.agg(
            F.min("doc_id"), F.max("doc_id")
        ).first()
        token_ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return (
            self.documents()
            .filter(col("doc_id").between(lit(min_doc_id), lit(max_doc_id)))
            .join(overlapping_docs, "doc_id")
            .select("doc_id", slice_start.alias("start"), token_ids.alias("token_ids"))
        )


def _checksums(batch: pa.RecordBatch) -> ColumnBatch:
    token_arrays = (ids.values.to_numpy().astype("<u4") for ids in batch["token_ids"])
    return {"ids_crc32": [zlib.crc32(ids) for ids in token_arrays]}


def export_token_ids(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write a token store, then read it back to return per-document offset, length and checksum."""
    store = TokenStore.write(
        read_corpus(spark, source),
        target or make_unique_path(spark, "token-ids"),
        tokenizer or tokenizer_path("byte_bpe_50k.json"),
        end_id,
    )
    checksums = map_batches(
        store.documents(), _checksums, "doc_id long, ids_crc32 long", None
    )
    return store.offsets().join(checksums, "doc_id")
