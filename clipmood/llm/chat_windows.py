"""Format conversations as training windows that fit a token budget.

Window boundaries fall between turns and are chosen from prefix sums of the token counts. Each
window after the first repeats the system turn and a few history turns as loss-masked context.

Long conversations are partitioned by turn number into segments that run in separate tasks. Each
segment receives a copy of the system turn and the last turns of the previous segment.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from clipmood.llm.arrays import lengths_to_offsets
from clipmood.llm.chat_template import ASSISTANT, BEGIN, END, SYSTEM, escape, marks

DEFAULT_TOKENIZER = "piece_bpe_32k.model"

_WINDOW_SCHEMA = """
    conv_id long, segment long, window int, n_turns int, n_repeated int, text string,
    loss_spans array<struct<start: int, end: int>>, token_ids array<int>, loss_mask array<boolean>,
    n_tokens int, over_budget boolean, is_split boolean
"""
_MAX_TURN = (1 << 63) - 1
_BATCH_SIZE = 1024


@dataclass(frozen=True)
class WindowPolicy:
    """Limits for splitting a conversation into windows.

    A window holds up to ``budget`` tokens. It repeats up to ``history_turns`` turns, using at most
    ``history_share`` of the budget, and never crosses a multiple of ``segment_turns`` in the turn
    numbers.
    """

    budget: int = 2048
    history_turns: int = 2
    history_share: float = 0.25
    segment_turns: int = 256

    def __post_init__(self):
        if self.budget < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "the budget must be positive, and the history shorter than a segment"
            )


def format_chats(
    turns: DataFrame,
    policy: WindowPolicy = WindowPolicy(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Group turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per training window.

    ``segment`` and ``window`` order a conversation's windows. Each row has ``text``, in which the
    first ``n_repeated`` turns are context and ``n_turns`` are new; ``loss_spans``, the code point
    ranges of the new assistant texts; ``token_ids`` with their ``loss_mask``; and ``n_tokens``. The
    tokenizer is a SentencePiece model, loaded from ``TOKENIZER_DIR`` by default. Unless a
    conversation spans several segments (``is_split``), its windows are emitted contiguously and in
    order, so they can be processed together without another shuffle.

    Text is never truncated: a turn that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``. Only the first system turn is repeated. A null text or role is treated
    as empty, null turn numbers sort last, ties are broken by role and text, and duplicate rows are
    kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces no windows.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    schema = StructType.fromDDL(_WINDOW_SCHEMA)
    format_fn = partial(
        _format_partition, Path(path).read_bytes(), policy, to_arrow_schema(schema)
    )
    return (
        _assign_segments(turns, policy)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "turn", "role", "text")
        .mapInArrow(format_fn, schema)
    )


def _assign_segments(turns: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Assign each turn to its segment, and copy it to the segments that need it as context.

    A sentinel row with a null turn sorts first and tells segment 0 that more segments follow.
    """
    segment_size = policy.segment_turns
    segmented = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn("segment", expr(f"greatest(turn, 0) div {segment_size}"))

    tails = segmented.where(
        col("turn") % segment_size >= segment_size - policy.history_turns
    )
    history = tails.withColumn("segment", col("segment") + 1)
    first_system = (
        segmented.where(col("role") == SYSTEM)
        .groupBy(col("conv_id").alias("owner"))
        .agg(F.min(struct("turn", "role", "text", "segment")).alias("system"))
    )
    join_condition = expr("conv_id <=> owner AND segment > system.segment")
    later_segments = (
        segmented.where("segment > 0").select("conv_id", "segment").distinct()
    )
    system_turns = later_segments.join(first_system, join_condition).select(
        "conv_id", "system.turn", "system.role", "system.text", "segment"
    )
    context = history.unionByName(system_turns).withColumn("is_new", lit(False))
    sentinels = later_segments.select("conv_id", lit(0).alias("segment")).distinct()
    rows = segmented.withColumn("is_new", lit(True)).unionByName(context)
    return rows.unionByName(sentinels, allowMissingColumns=True)


class _EncodedTurn(NamedTuple):
    """A turn's opening delimiter, escaped text and closing delimiter, as strings and token ids."""

    role: str
    parts: tuple[str, str, str]
    ids: tuple[list[int], list[int], list[int]]
    n_tokens: int


def _encode_turn(tokenizer: SentencePieceProcessor, row: dict) -> _EncodedTurn:
    prefix, suffix = marks(row["role"])
    parts = (prefix, escape(row["text"]), suffix)
    ids = tuple(
        [tokenizer.eos_id()] if part == END else tokenizer.encode(part)
        for part in parts
    )
    return _EncodedTurn(row["role"], parts, ids, sum(map(len, ids)))


def _format_partition(
    model: bytes,
    policy: WindowPolicy,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = SentencePieceProcessor(model_proto=model)
    rows = (row for batch in batches for row in batch.to_pylist())
    segments = groupby(rows, itemgetter("conv_id", "segment"))
    windows = chain.from_iterable(
        _format_segment(tokenizer, policy, group) for _, group in segments
    )
    for window_batch in batched(windows, _BATCH_SIZE // 4):
        yield pa.RecordBatch.from_pylist(window_batch, schema)


def _format_segment(
    tokenizer: SentencePieceProcessor, policy: WindowPolicy, rows: Iterator[dict]
) -> Iterator[dict]:
    first = next(rows)
    is_sentinel = first["turn"] is None
    metadata = {
        "conv_id": first["conv_id"],
        "segment": first["segment"],
        "is_split": is_sentinel or first["segment"] > 0,
    }
    windows = _split_into_windows(
        tokenizer, policy, rows if is_sentinel else chain([first], rows)
    )
    for idx, (context, new_turns) in enumerate(windows):
        yield metadata | {"window": idx} | _render_window(
            tokenizer.bos_id(), policy.budget, context, new_turns
        )


def _split_into_windows(
    tokenizer: SentencePieceProcessor, policy: WindowPolicy, rows: Iterable[dict]
) -> Iterator[tuple[list[_EncodedTurn], list[_EncodedTurn]]]:
    """Yield the context turns and the new turns for each window of a segment."""
    history = _TurnHistory(policy)
    for batch in batched(rows, _BATCH_SIZE):
        history.add(
            [_encode_turn(tokenizer, row) for row in batch if not row["is_new"]]
        )
        turns = [_encode_turn(tokenizer, row) for row in batch if row["is_new"]]
        offsets = lengths_to_offsets([turn.n_tokens for turn in turns])
        start = 0
        while start < len(turns):
            context = history.context_for(turns[start])
            capacity = policy.budget - _count_window_tokens(context)
            end = max(
                np.searchsorted(offsets, offsets[start] + capacity, side="right") - 1,
                start + 1,
            )
            yield context, turns[start:end]
            history.add(turns[start:end])
            start = end


class _TurnHistory:
    """Context for later windows: the first system turn and the most recent non-system turns."""

    def __init__(self, policy: WindowPolicy):
        self._policy = policy
        self._system: list[_EncodedTurn] = []
        self._history: list[_EncodedTurn] = []

    def add(self, turns: list[_EncodedTurn]) -> None:
        self._system = (
            self._system or [turn for turn in turns if turn.role == SYSTEM][:1]
        )
        history = self._history + [turn for turn in turns if turn.role != SYSTEM]
        self._history = history[max(len(history) - self._policy.history_turns, 0) :]

    def context_for(self, turn: _EncodedTurn) -> list[_EncodedTurn]:
        budget = self._policy.budget
        capacity = min(
            budget * self._policy.history_share,
            budget - _count_window_tokens([*self._system, turn]),
        )
        cumulative_tokens = np.cumsum(
            [previous.n_tokens for previous in reversed(self._history)]
        )
        n_retained = np.searchsorted(cumulative_tokens, capacity, side="right")
        return self._system + self._history[len(self._history) - n_retained :]


def _count_window_tokens(turns: list[_EncodedTurn]) -> int:
    """Count the tokens in a window of these turns, including the BOS token."""
    return 1 + sum(turn.n_tokens for turn in turns)


def _render_window(
    bos_id: int, budget: int, context: list[_EncodedTurn], new_turns: list[_EncodedTurn]
) -> dict:
    text = BEGIN
    spans = []
    ids = [bos_id]
    mask = [False]
    for idx, turn in enumerate(context + new_turns):
        is_target = turn.role == ASSISTANT and idx >= len(context)
        for part, part_ids, has_loss in zip(
            turn.parts, turn.ids, (False, is_target, False)
        ):
            if has_loss:
                spans.append((len(text), len(text) + len(part)))
            text += part
            ids += part_ids
            mask += [has_loss] * len(part_ids)
    return {
        "n_turns": len(new_turns),
        "n_repeated": len(context),
        "text": text,
        "loss_spans": spans,
        "token_ids": ids,
        "loss_mask": mask,
        "n_tokens": len(ids),
        "over_budget": len(ids) > budget,
    }
