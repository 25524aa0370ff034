"""Vector bin packing of examples into training sequences.

Each sequence has three limits: total tokens, segment count, and tokens that contribute to the loss.
The loss limit balances gradient weight across instruction batches. Pieces are assigned using the
dot-product heuristic (Panigrahy et al., "Heuristics for vector bin packing", 2011).

Token ids are stored as binary values of little-endian 32-bit integers, so Spark can slice, shuffle
and checksum them without decoding each id. A loss mask is a string with a ``0`` or ``1`` per token.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    element_at,
    explode,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    replace,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dialtide.functions.numbers import floor_div
from dialtide.llm.arrays import runs_to_binary
from dialtide.llm.corpus import corpus_size, document_texts, read_corpus, text_or_empty
from dialtide.llm.encoding import ENCODING_BATCH_BYTES, tokenizer_path, worker_encoder
from dialtide.llm.tasks import ColumnBatch, map_batches, map_groups
from dialtide.operators.intervals import explode_range
from dialtide.operators.ranking import slice_by_range, exclusive_running_total
from dialtide.session import materialize

ID_BYTES = 4
# Target number of pieces per packing pool. Each pool ends with one partially filled sequence, and
# its packing time is quadratic in this value.
POOL_PIECES = 2000
_BYTES_PER_TOKEN = 4

_PIECE_KEY = ("doc_id", "part", "start", "ids", "loss_mask")
_PIECES_SCHEMA = (
    "doc_id long, part long, start long, length long, loss_tokens long, doc_tokens long, "
    "sequence_id long, offset long, ids binary, loss_mask string"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def place(demands: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign items to bins and return each item's bin index and offset in the first dimension.

    ``demands`` has one row per dimension and one column per item. Bins are filled one at a time by
    greedily selecting, among the items that fit, the one whose demand has the largest dot product
    with the remaining capacity. Dimensions are normalized by capacity and weighted by mean demand.
    Ties are broken by item order.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("An item exceeds the capacity of a bin.")
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    bins = np.full(demands.shape[1], -1)
    offsets = np.zeros(demands.shape[1], np.int64)
    current_bin, remaining = 0, capacity.copy()
    for _ in range(len(bins)):
        fits = (bins < 0) & (demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            remaining = capacity.copy()
            fits = bins < 0
        item = np.where(
            fits, (weighted_demands * remaining[:, None]).sum(axis=0), -1
        ).argmax()
        bins[item], offsets[item] = current_bin, capacity[0] - remaining[0]
        remaining -= demands[:, item]
    return bins, offsets


def _concat_binaries(array_column: str) -> Column:
    return aggregate(array_column, lit(b""), lambda acc, x: concat(acc, x))


def _loss_split_points(max_loss_tokens: int) -> Column:
    """Return offsets that split an example into spans of at most ``max_loss_tokens`` loss tokens.

    The offsets include 0 and the end of the example.
    """
    spans = regexp_extract_all(
        "loss_mask", lit(f"(?:0*+1){{1,{max_loss_tokens}}}+0*+|0++"), 0
    )
    offsets = aggregate(
        spans,
        array(lit(0)),
        lambda acc, span: array_append(acc, element_at(acc, -1) + octet_length(span)),
    )
    return coalesce(offsets, array(lit(0), "doc_tokens"))


def _split_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split oversized examples at the sequence limits, leaving those that fit as a single piece."""
    start = col("start")
    length = col("length")
    end = get("cuts", col("stretch") + 1)
    unmasked_step = min(limits.tokens, limits.loss_tokens)
    step = when(col("loss_mask").isNull(), unmasked_step).otherwise(limits.tokens)
    loss_token_count = octet_length(replace("loss_mask", lit("0")))
    return (
        examples.select(col("doc_id").cast("long"), "part", "ids", "loss_mask")
        .withColumn("doc_tokens", (octet_length("ids") / ID_BYTES).cast("int"))
        .filter(col("doc_tokens") > 0)
        .withColumn("cuts", _loss_split_points(limits.loss_tokens))
        .select("*", posexplode_outer("cuts").alias("stretch", "first"))
        .withColumn("start", explode(sequence("first", end - 1, step)))
        .withColumn("length", least(step, end - start))
        .withColumn("ids", col("ids").substr(start * ID_BYTES + 1, length * ID_BYTES))
        .withColumn(
            "loss_mask", col("loss_mask").cast("binary").substr(start + 1, length)
        )
        .withColumn("loss_mask", col("loss_mask").cast("string"))
        .withColumn("loss_tokens", coalesce(loss_token_count, length))
        .drop("cuts", "stretch", "first")
    )


def _pack(
    examples: DataFrame, limits: SequenceLimits, expected_pieces: int | None = None
) -> DataFrame:
    """Pack distinct examples, which must have a ``part`` column.

    Pass ``expected_pieces`` to avoid an extra pass over the data to count the pieces.
    """
    pieces = _split_examples(examples, limits)
    num_pools = (
        pieces.count() if expected_pieces is None else expected_pieces
    ) // POOL_PIECES + 1
    capacity = np.array(astuple(limits))

    def pack_pool(pool: pa.RecordBatch) -> ColumnBatch:
        pool = pool.sort_by([(name, "ascending") for name in _PIECE_KEY])
        lengths = pool["length"].to_numpy()
        demands = np.stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        bins, offsets = place(demands, capacity)
        return dict(
            zip(pool.schema.names, pool.columns),
            sequence_id=bins * num_pools + pool["pool"].to_numpy(),
            offset=offsets,
        )

    pooled = pieces.withColumn("pool", pmod(xxhash64(*_PIECE_KEY), lit(num_pools)))
    return map_groups(pooled, "pool", pack_pool, _PIECES_SCHEMA)


def pack_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split examples (``doc_id``, ``ids``, ``loss_mask``) into pieces and pack them into sequences.

    Each piece records its ``start`` and ``length`` within an example of ``doc_tokens`` tokens, its
    ``ids``, ``loss_mask`` and ``loss_tokens``, and its ``offset`` within ``sequence_id``. Pieces
    are hash-partitioned into pools, so no single source, id or long example can cause task skew,
    and the result is independent of input order.

    A null mask means every token contributes to the loss. Examples without tokens produce no
    pieces. Duplicate rows are all packed, each with its own ``part`` number so that they are also
    distributed across pools. ``doc_id`` may be null or non-unique. Other columns are ignored.
    """
    example_counts = examples.groupBy("doc_id", "ids", "loss_mask").count()
    numbered_examples = explode_range(example_counts, lit(0), col("count") - 1, "part")
    return _pack(materialize(numbered_examples), limits)


def _encode_texts(texts: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Replace the ``text`` column with token ``ids`` terminated by ``end_id``."""

    def encode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids = worker_encoder(tokenizer).encode(batch["text"], end_id)
        return {
            "ids": runs_to_binary(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
        }

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    return map_batches(
        texts,
        encode_batch,
        f"{passthrough_schema}, ids binary",
        batch_bytes=ENCODING_BATCH_BYTES,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack them. Every token contributes to the loss.

    A null or empty text is encoded as just ``end_id``, and a very long text spans multiple
    sequences. Empty input returns no pieces. See :mod:`dialtide.llm.corpus` for how ids and other
    columns are handled.
    """
    texts = document_texts(docs)
    num_docs, total_bytes = corpus_size(texts)
    default_columns = {"part": lit(0), "loss_mask": lit(None).cast("string")}
    examples = _encode_texts(texts, tokenizer, end_id).withColumns(default_columns)
    max_piece_tokens = min(limits.tokens, limits.loss_tokens)
    return _pack(
        examples,
        limits,
        num_docs + total_bytes // (_BYTES_PER_TOKEN * max_piece_tokens),
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    role: str = "assistant",
    part_tokens: int = 1 << 16,
) -> DataFrame:
    """Tokenize and pack conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Each conversation becomes one example, keyed by ``doc_id``, with its turns concatenated in order
    and each followed by ``end_id``. Only turns from ``role`` contribute to the loss. After every
    ``part_tokens`` tokens, the next turn starts a new ``part``, so a conversation does not have to
    fit in a single task.

    Rows are deduplicated, and rows with a null ``conv_id`` are dropped. Null text is treated as
    empty, and null turn numbers sort first.
    """
    loss_flag = (
        col("role").eqNullSafe(role).cast("int").cast("string").alias("bears_loss")
    )
    distinct_turns = (
        turns.filter(col("conv_id").isNotNull())
        .select(col("conv_id").alias("doc_id"), "turn", loss_flag, text_or_empty())
        .distinct()
    )
    length = (octet_length("ids") / ID_BYTES).cast("int")
    turn = struct("turn", repeat("bears_loss", length).alias("mask"), "ids").alias(
        "turn"
    )
    encoded = _encode_texts(distinct_turns, tokenizer, end_id).select(
        "doc_id", turn, length.alias("length")
    )
    sliced = slice_by_range(materialize(encoded), ["doc_id", "turn"], "slice")
    examples = (
        exclusive_running_total(
            sliced, ["doc_id"], "turn", "length", col("slice"), "before"
        )
        .groupBy("doc_id", floor_div("before", part_tokens).alias("part"))
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumns(
            {
                "ids": _concat_binaries("turns.ids"),
                "loss_mask": array_join("turns.mask", ""),
            }
        )
    )
    return _pack(materialize(examples.drop("turns")), limits)


def assemble_sequences(
    pieces: DataFrame, width: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build training rows with ``sequence_id``, ``ids``, ``loss_mask`` and ``segment_lengths``.

    Each sequence is padded to ``width`` unless its length is a power of two. Padding is masked out
    of the loss.
    """
    mask = coalesce("loss_mask", repeat(lit("1"), col("length").cast("int")))
    segment = struct("offset", "length", "ids", mask.alias("loss_mask"))
    length = col("length").cast("int")
    padded_length = when(bit_count(length) == 1, length).otherwise(width)
    pad_bytes = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(segment)).alias("segments"),
            F.sum("length").alias("length"),
        )
        .select(
            "sequence_id",
            rpad(
                _concat_binaries("segments.ids"), padded_length * ID_BYTES, pad_bytes
            ).alias("ids"),
            rpad(array_join("segments.loss_mask", ""), padded_length, "0").alias(
                "loss_mask"
            ),
            col("segments.length").alias("segment_lengths"),
        )
    )


def packing_plan(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = 1
) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token ids."""
    pieces = pack_documents(
        docs, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def packed_documents(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Read the corpus and return its :func:`packing_plan` for 2,048-token sequences."""
    return packing_plan(read_corpus(spark, source), tokenizer)
