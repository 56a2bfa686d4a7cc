r"""Formatting of conversations into one training text each, with the spans to learn from.

A turn becomes ``<|im_start|>role\ntext<|im_end|>\n``. Inside roles and texts a
backslash is put into every ``<|`` (and one more where backslashes stand there
already), so that only the template's own marks read as marks, and
``unescaped`` gives back what was said.

The bytes of all turns of a batch are assembled at once: segment lengths give
offsets, offsets give the index of every byte's source, and one numpy take
copies marks, roles and texts into the buffer of the Arrow column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.llm.words import pieces, text_buffers

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
LEARNT_ROLE = "assistant"


def escaped(text: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(text.fill_null(""), r"<(\\*)\|", r"<\\\1|")


def escaped_role(role: pa.Array) -> pa.Array:
    """A role ends at the first line break, so its own ones are spelt out."""
    role = pc.replace_substring(role.fill_null(""), "\\", "\\\\")
    return escaped(pc.replace_substring(role, "\n", "\\n"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def unescaped_role(role: Column) -> Column:
    breaks = F.regexp_replace(unescaped(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(breaks, F.lit("\\\\"), F.lit("\\"))


def assembled(role: pa.Array, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all turns, and each turn's five segment offsets in them (start, role, break, text, end)."""
    marks = [np.frombuffer(mark.encode(), np.uint8) for mark in (START, MIDDLE, END)]
    roles, role_at = text_buffers(role)
    texts, text_at = text_buffers(text)
    source = np.concatenate([*marks, roles, texts])
    firsts = np.cumsum([0, *map(len, marks), len(roles)])
    n = len(role)
    begins = np.stack(
        [np.full(n, firsts[0]), firsts[3] + role_at[:-1], np.full(n, firsts[1]), firsts[4] + text_at[:-1], np.full(n, firsts[2])], 1
    ).ravel()
    lengths = np.stack(
        [np.full(n, len(marks[0])), np.diff(role_at), np.full(n, len(marks[1])), np.diff(text_at), np.full(n, len(marks[2]))], 1
    ).ravel()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    index = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], lengths)
    return source[index], offsets


def _conversations(rows: pa.Table) -> pa.RecordBatch:
    """Whole conversations, turn by turn in their order, as one row each."""
    rows = rows.combine_chunks()
    ids, role, text = (rows.column(name).combine_chunks() for name in ("conv_id", "role", "text"))
    role_text, text = escaped_role(role), escaped(text)
    parts = [assembled(role_text.slice(a, b - a), text.slice(a, b - a)) for a, b in pieces(text)]
    data = np.concatenate([part for part, _ in parts])
    ends = np.cumsum([0] + [len(part) for part, _ in parts])
    offsets = np.concatenate([at[:-1] + end for (_, at), end in zip(parts, ends)] + [ends[-1:]])
    code = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    first = np.flatnonzero(np.diff(code, prepend=-1))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    learnt = np.flatnonzero(pc.equal(role, LEARNT_ROLE).fill_null(False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, learnt, "right") - 1
    begin = chars[offsets[5 * learnt + 3]]
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - chars[offsets[5 * first[owner]]]), pa.array(chars[offsets[5 * learnt + 4]] - begin)], ["start", "length"]
    )
    until = np.append(offsets[5 * first], len(data))
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(first)),
            pa.array(np.diff(first, append=len(ids))),
            pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(until), pa.py_buffer(data)).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)), spans),
        ],
        ["conv_id", "n_turns", "formatted", "learnt"],
    )


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        code = pa.concat_arrays([waiting[-1].column("conv_id")[-1:], batch.column("conv_id")] if waiting else [batch.column("conv_id")])
        changes = np.flatnonzero(np.diff(code.dictionary_encode(null_encoding="encode").indices.to_numpy()))
        if len(changes):
            cut = int(changes[-1]) + (0 if waiting else 1)
            yield _conversations(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting, batch = [], batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield _conversations(pa.Table.from_batches(waiting))


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Columns: conv_id, n_turns, formatted (the training text) and learnt, the
    spans (start and length in code points) that hold the assistant's texts.
    Turns stand in the order of ``turn`` (null first), ties in that of role and
    text; repeated rows stay. Null roles and texts count as empty. Rows without
    conv_id make one conversation.
    """
    schema = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(_format, f"conv_id {schema}, n_turns bigint, formatted string, learnt array<struct<start:bigint,length:bigint>>")
    )


def read_back(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    turns = F.split(text, END.replace("|", r"\|"))
    body = lambda turn: F.substring(turn, F.lit(len(START) + 1), F.length(turn))
    role = lambda turn: F.substring_index(body(turn), MIDDLE, 1)
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda turn: F.struct(
            unescaped_role(role(turn)).alias("role"),
            unescaped(F.substring(body(turn), F.length(role(turn)) + 2, F.length(turn))).alias("text"),
        ),
    )
