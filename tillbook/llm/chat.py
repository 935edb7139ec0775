"""Convert chat transcripts to token ids with a loss mask.

Each conversation is rendered in full and tokenized once, keeping the tokens' character offsets.
The text spans to train on are then mapped to tokens by binary search over those offsets. Template
markers are special tokens, so no token crosses a text boundary.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby, islice, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillbook.llm.frames import broadcast_if_small, with_computed_columns
from tillbook.llm.vocabularies import BYTE_LEVEL_MODEL, read_vocabulary
from tillbook.operators.running import running_sum, with_running_aggregates
from tillbook.sources.scratch import materialise

_CHARACTERS_PER_TURN = 32
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of any marker or ``reserved`` string.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in self.markers + self.reserved
        ):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The special tokens appended to the tokenizer's vocabulary."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """Escape backslashes, markers and reserved strings in the text."""
        pattern = "|".join(map(re.escape, self.markers + self.reserved))
        return re.sub(rf"(?s)(?={pattern}).", r"\g<0>\\", text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        """Reverse ``escape``. Also works on a concatenation of escaped texts."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the transcript for (role, text) pairs and the character span of each text."""
        segments = []
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            segments += [header, self.escape(text), self.turn_end]
        ends = np.cumsum([len(segment) for segment in segments], dtype=int)
        return "".join(segments), ends.reshape(-1, 3)[:, :2]

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Parse a transcript produced by ``render`` back into (role, text) pairs."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), transcript, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_chats(
    turns_df: DataFrame,
    tokenizer: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    *,
    learned_roles: Collection[str] = ("assistant",),
    part_characters: int = 2**20,
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into tokenized conversations.

    Returns one row per conversation with ``conv_id``, ``part``, ``formatted``, ``token_ids`` and
    ``loss_mask``, which is true only for the text tokens of ``learned_roles``. ``tokenizer`` is the
    path to a byte-level ``tokenizers`` file. A conversation longer than ``part_characters`` is
    split at turn boundaries into several rows; concatenating them by ``part`` restores it exactly.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    vocab_bc = turns_df.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer, BYTE_LEVEL_MODEL)
    )

    def encode_chunk(chunk: pa.Array) -> list[tuple]:
        encoder = _load_tokenizer(vocab_bc.value, template)
        rows = chunk.to_pylist()
        return list(
            zip(
                *(
                    _format_conversation(turns, encoder, template, learned_roles)
                    for turns in rows
                )
            )
        )

    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    turn_struct = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    conversations_df = (
        _with_parts(turns_df.select("conv_id", "turn", *filled_cols), part_characters)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
    )
    schema_ddl = "formatted string, token_ids array<int>, loss_mask array<boolean>"
    return with_computed_columns(
        conversations_df, "turns", schema_ddl, encode_chunk
    ).drop("turns")


def decode_chats(
    chats_df: DataFrame,
    tokenizer: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add the decoded ``turns``, and the text selected by the loss mask as ``loss_text``."""
    vocab_bc = chats_df.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer, BYTE_LEVEL_MODEL)
    )

    def decode_chunk(chunk: pa.StructArray) -> tuple[list, list]:
        decoder = _load_tokenizer(vocab_bc.value, template)
        turns = []
        loss_texts = []
        for ids, mask in zip(*chunk.flatten()):
            turns.append(
                template.parse(decoder.decode(ids.values.to_numpy().tolist(), False))
            )
            loss_ids = ids.values.filter(mask.values).to_numpy().tolist()
            loss_texts.append(template.unescape(decoder.decode(loss_ids, False)))
        return turns, loss_texts

    schema_ddl = "turns array<struct<role: string, text: string>>, loss_text string"
    return with_computed_columns(
        chats_df, struct("token_ids", "loss_mask"), schema_ddl, decode_chunk
    )


def compute_chat_digests(
    chats_df: DataFrame,
    tokenizer: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Compute per-conversation control totals from the token ids, to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the text selected by the loss mask. Parts are hashed incrementally, so a
    whole conversation never has to fit in memory.
    """
    turn_texts = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts_df = decode_chats(chats_df, tokenizer, template).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(turn_texts, "").alias("said"),
        "loss_text",
        length("formatted").alias("formatted_chars"),
    )
    schema = StructType(
        [chats_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = starmap(_digest_conversation, groupby(rows, itemgetter("conv_id")))
        while output_rows := list(islice(digests, 1024)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(digest_partition, schema)


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    totals = Counter()
    for part in parts:
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["loss_text"].encode())
        totals.update(
            n_turns=part["n_turns"],
            loss_chars=len(part["loss_text"]),
            formatted_chars=part["formatted_chars"],
        )
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def _with_parts(turns_df: DataFrame, part_characters: int) -> DataFrame:
    """Add ``part``: the number of full parts before the turn, or 0 if no split is needed."""
    turn_size = length("text") + _CHARACTERS_PER_TURN
    sizes_df = turns_df.groupBy(col("conv_id").alias("overlong")).agg(
        F.sum(turn_size).alias("size")
    )
    long_ids_df = materialise(
        sizes_df.where(col("size") > part_characters).drop("size"), "overlong"
    )
    if long_ids_df.isEmpty():
        return turns_df.withColumn("part", lit(0).cast("long"))
    long_ids_df = broadcast_if_small(long_ids_df)
    join_cond = col("conv_id").eqNullSafe(col("overlong"))
    order_by = [asc_nulls_last("turn"), "role", "text"]
    long_df = turns_df.join(long_ids_df, join_cond, "semi")
    long_df = with_running_aggregates(
        long_df, ["conv_id"], order_by, end=running_sum(turn_size)
    )
    part = floor((col("end") - turn_size) / part_characters)
    short_df = turns_df.join(long_ids_df, join_cond, "anti").withColumn("part", lit(0))
    return short_df.unionByName(long_df.withColumn("part", part).drop("end"))


def _format_conversation(
    turns: list[dict],
    tokenizer: Tokenizer,
    template: ChatTemplate,
    learned_roles: Collection[str],
) -> tuple[str, list[int], np.ndarray]:
    transcript, spans = template.render((turn["role"], turn["text"]) for turn in turns)
    spans = spans[[turn["role"] in learned_roles for turn in turns]]
    encoding = tokenizer.encode(transcript, add_special_tokens=False)
    starts, ends = np.array(encoding.offsets).T
    mask = np.zeros(len(starts), bool)
    start_idx = starts.searchsorted(spans[:, 0])
    end_idx = ends.searchsorted(spans[:, 1], "right")
    for start, end in zip(start_idx, end_idx):
        mask[start:end] = True
    return transcript, encoding.ids, mask


@lru_cache(maxsize=2)
def _load_tokenizer(file: bytes, template: ChatTemplate) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(template.markers))
    return tokenizer
