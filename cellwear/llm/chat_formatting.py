"""Format conversations as token ids with loss masks, built from separately tokenized segments.

Each conversation yields one row per ``turns_per_part`` turns; concatenating its parts in order gives the full token
sequence. Nearly all conversations have one part. Very long ones are ranked in slices and tokenized across many
tasks, so no task holds the whole conversation in memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    floor,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from cellwear.llm.chat_template import ChatCodec, ChatTemplate, load_vocabulary
from cellwear.operators.ordered import with_rank

_TOKENS_TYPE = pa.struct(
    {"input_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
)
_DIGESTS_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 1024


class ChatFormatter:
    """Tokenize conversations and decode them for auditing. Only the driver needs the vocabulary file."""

    def __init__(
        self,
        spark: SparkSession,
        vocabulary_path: str,
        template: ChatTemplate = ChatTemplate(),
    ):
        self.template = template
        self.vocabulary = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def codec(self) -> ChatCodec:
        """Return a codec that converts between turns, token ids and formatted text."""
        return ChatCodec(self.template, self.vocabulary.value)

    def format(self, conversations: DataFrame, turns_per_part: int = 256) -> DataFrame:
        """Return ``conv_id``, the zero-based ``part``, the number of ``parts``, ``input_ids`` and ``loss_mask``.

        Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are kept as
        separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
        conversation. Other columns are ignored, and empty input gives an empty result. An unbroken run of thousands
        of characters is tokenized in chunks; its text is preserved, but its ids can differ from unchunked output.
        """
        turns_df = conversations.selectExpr(
            "struct(CAST(conv_id AS long) AS conv_id) AS conversation",
            "turn IS NULL AS unplaced",
            "turn",
            "make_valid_utf8(coalesce(role, '')) AS role",
            "make_valid_utf8(coalesce(text, '')) AS text",
        )
        ranked_df = with_rank(
            turns_df, ["conversation"], ["unplaced", "turn", "role", "text"], "place"
        )
        part_index = floor((col("place") - 1) / turns_per_part).alias("part")
        num_parts = ceil(col("group_rows") / turns_per_part).alias("parts")
        parts_df = ranked_df.groupBy("conversation", part_index, num_parts).agg(
            sort_array(collect_list(struct("place", "role", "text"))).alias("turns")
        )

        @arrow_udf(from_arrow_type(_TOKENS_TYPE))
        def tokenize_parts(parts: pa.Array, is_first: pa.Array) -> pa.Array:
            codec = self.codec()
            turns_by_part = (
                [(turn["role"], turn["text"]) for turn in part.as_py()]
                for part in parts
            )
            return pa.array(
                list(map(codec.assemble, turns_by_part, is_first.to_pylist())),
                _TOKENS_TYPE,
            )

        tokenized_df = parts_df.withColumn(
            "tokens", tokenize_parts("turns", col("part") == 0)
        )
        return tokenized_df.select("conversation.conv_id", "part", "parts", "tokens.*")

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Compute per-conversation digests from token ids and loss masks alone, to audit formatted output.

        ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` turns. ``loss_sha256`` and
        ``loss_chars`` describe the unescaped text selected by the loss mask, and ``formatted_chars`` is the length
        of the full decoded text. Hashing is sequential, so a long conversation's parts are streamed through a single
        task in order.
        """

        def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = self.codec()
            conversations = groupby(_iter_token_rows(batches), lambda row: row[0])
            rows = (
                (conv_id, *_compute_digests(codec, parts))
                for conv_id, parts in conversations
            )
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(batch_rows, _DIGESTS_TYPE)
                )

        single = formatted_df.where("parts = 1")
        multi = (
            formatted_df.where("parts > 1")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
        )
        return DataFrame.union(
            *(
                df.mapInArrow(hash_batches, from_arrow_type(_DIGESTS_TYPE))
                for df in (single, multi)
            )
        )


def _iter_token_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        ids, masks = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("input_ids", "loss_mask")
        )
        yield from zip(batch["conv_id"].to_pylist(), ids, masks)


def _compute_digests(
    codec: ChatCodec, parts: Iterable[tuple]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for _, ids, mask in parts:
        for role, text in codec.turns(ids):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = codec.learned_text(ids, mask)
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(codec.render(ids))
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
