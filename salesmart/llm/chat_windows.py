"""Conversations as training windows of a bounded number of tokens.

Turns are rendered with role markers. Running sums of their tokens cut a conversation into
windows of whole turns. Every window opens with the conversation's system turn and a limited
history of the turns before it; these repeated turns are context only. The loss mask covers
each assistant text once, in the window where it is new.
"""

from __future__ import annotations

import hashlib
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrow_rows import values, with_columns
from salesmart.llm.token_files import token_counter

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
SECTION_WINDOWS = 32  # a longer conversation is split into sections of so many windows
TURNS_SUMMED = 512  # turn numbers whose tokens are summed together first

START, END = "<|im_start|>", "<|im_end|>\n"
SCHEMA = ("conv_id long, first_token long, formatted string, repeated_turns int, "
          "loss_spans array<struct<start: int, end: int>>, tokens long")


def escape(text: str) -> str:
    """Gives every ``<|`` another bar, so that no marker can occur inside a text."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def render(role: str, text: str) -> str:
    return f"{START}{escape(role).replace(chr(10), '<|nl|>')}\n{escape(text)}{END}"


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a window."""
    turns = [turn.partition("\n") for turn in formatted.split(START)[1:]]
    return [(unescape(role.replace("<|nl|>", "\n")), unescape(text.removesuffix(END))) for role, _, text in turns]


def _with_tokens(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    counter = token_counter(turns.sparkSession, tokenizer_file)

    def count(batches):
        size = counter()
        for batch in batches:
            sizes = [size(render(r, t)) for r, t in zip(values(batch.column("role")), values(batch.column("text")), strict=True)]
            yield with_columns(batch, {"tokens": pa.array(sizes, pa.int64())})

    return turns.mapInArrow(count, "conv_id long, turn long, role string, text string, tokens long")


def _with_positions(turns: DataFrame) -> DataFrame:
    """Adds ``at``, the tokens of the conversation before each turn. Sums over stretches of
    turn numbers come first, so that a very long conversation is summed by many tasks."""
    turns = turns.withColumn("stretch", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_SUMMED))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("c").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    sums = (turns.groupBy(F.col("conv_id").alias("c"), F.col("stretch").alias("s")).agg(F.sum("tokens").alias("sum"))
            .select("c", "s", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")))
    return (turns.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .join(sums, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s")))
            .select("conv_id", "turn", "role", "text", "tokens", (F.col("before") + F.col("inside")).alias("at")))


def format_conversations(turns: DataFrame, tokenizer_file: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: (conv_id, first_token, formatted, repeated_turns, loss_spans, tokens).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Windows of a
    conversation follow each other by ``first_token``. ``repeated_turns`` is the number of
    turns at the start that other windows hold as new ones; ``loss_spans`` are code points of
    ``formatted``. A window exceeds the budget only if its system turn and one new turn do.

    Null roles and texts count as empty. Rows with equal turn numbers are ordered by role and
    text, repeated rows are turns of their own, null turn numbers come first, and rows with a
    null conv_id form one conversation. An empty table gives no windows.
    """
    section = SECTION_WINDOWS * budget
    clean = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    placed = _with_positions(_with_tokens(clean, tokenizer_file)).withColumn("section", F.floor(F.col("at") / section))
    system = (placed.where("role = 'system'").groupBy(F.col("conv_id").alias("c"))
              .agg(F.min(F.struct("at", "text", "tokens")).alias("system")))
    # The last turns before a section are also its first history.
    follows = (F.col("section") + 1) * section - F.col("at") <= history
    sections = F.when(follows, F.array("section", F.col("section") + 1)).otherwise(F.array("section"))
    rows = (placed.withColumn("part", F.explode(sections))
            .join(system, F.col("conv_id").eqNullSafe(F.col("c")), "left")
            .select("conv_id", "part", "at", "role", "text", "tokens", (F.col("part") > F.col("section")).alias("old"),
                    F.col("system.at").alias("system_at"),
                    F.col("system.text").alias("system_text"),
                    F.col("system.tokens").alias("system_tokens")))
    return (rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "at")
            .mapInArrow(lambda batches: _windows(batches, budget, history), SCHEMA))


def _windows(batches, budget: int, history: int):
    """Walks through sorted turns; holds one window and its history at a time."""
    key, recent, new, size = object(), deque(), [], 0
    system: tuple | None = None

    def context():
        """The turns to repeat before new ones: the system turn and what history allows."""
        kept, left = [], history
        for turn in reversed(recent):
            left -= turn[3]
            if left < 0:
                break
            kept.append(turn)
        kept.reverse()
        first = kept[0] if kept else (new[0] if new else None)
        if system and first and system[0] < first[0]:
            kept.insert(0, system)
        return kept

    def window():
        repeated = context()
        parts, spans, at = [], [], 0
        for n, (_, role, text, _) in enumerate([*repeated, *new]):
            turn = render(role, text)
            if n >= len(repeated) and role == "assistant":
                end = at + len(turn) - len(END)
                spans.append({"start": end - len(escape(text)), "end": end})
            parts.append(turn)
            at += len(turn)
        return {"conv_id": key[0], "first_token": new[0][0], "formatted": "".join(parts), "repeated_turns": len(repeated),
                "loss_spans": spans, "tokens": sum(t[3] for t in [*repeated, *new])}

    def remember(turns):
        recent.extend(turns)
        while len(recent) > 1 and sum(t[3] for t in recent) - recent[0][3] >= history:
            recent.popleft()

    out = []
    for batch in batches:
        for row in zip(*(values(batch.column(c)) for c in ("conv_id", "part", "at", "role", "text", "tokens", "old", "system_at", "system_text", "system_tokens")), strict=True):
            turn = row[2:6]
            if row[:2] != key:
                if new:
                    out.append(window())
                key, new, size = row[:2], [], 0
                recent.clear()
                system = (row[7], "system", row[8], row[9]) if row[7] is not None else None
            if row[6]:
                remember([turn])
                continue
            if new and size + turn[3] > budget:
                out.append(window())
                remember(new)
                new = []
            if not new:
                new = [turn]
                size = sum(t[3] for t in context()) + turn[3]
                while size > budget and recent:  # a long new turn leaves less room for history
                    recent.popleft()
                    size = sum(t[3] for t in context()) + turn[3]
            else:
                new.append(turn)
                size += turn[3]
            if len(out) >= 64:
                yield pa.RecordBatch.from_pylist(out, _ARROW)
                out = []
    if new:
        out.append(window())
    yield pa.RecordBatch.from_pylist(out, _ARROW)


_ARROW = pa.schema([("conv_id", pa.int64()), ("first_token", pa.int64()), ("formatted", pa.string()), ("repeated_turns", pa.int32()),
                    ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("tokens", pa.int64())])


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Reads the windows back: per conversation its turns and the text under the loss mask.

    The digests run over a conversation in order, so its windows stream through one task,
    which holds one of them at a time.
    """
    def read(batches):
        key, state, out = None, None, []

        def ended():
            n, turns, chars, loss, formatted = state
            out.append((key[0], n, turns.hexdigest(), chars, loss.hexdigest(), formatted))

        for batch in batches:
            for conv, text, repeated, spans in zip(*(values(batch.column(c), 64) for c in ("conv_id", "formatted", "repeated_turns", "loss_spans")), strict=True):
                if key != (conv,):
                    if state:
                        ended()
                    key, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                new = parse(text)[repeated:]
                state[0] += len(new)
                for role, said in new:
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    target = unescape(text[span["start"] : span["end"]])
                    state[2] += len(target)
                    state[3].update(target.encode())
                state[4] += len(text)
            yield as_batch(out)
            out.clear()
        if state:
            ended()
        yield as_batch(out)

    kinds = (("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()))

    def as_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], names=[n for n, _ in kinds])

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_token")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
