"""Chat conversations as training text with a loss mask, assembled column by column.

Each turn becomes `<|im_start|>role`, a line break, the text, `<|im_end|>` and a line break. The
lengths of all segments give their places in one preallocated buffer, into which headers and texts of
a whole batch are scattered at once. Control strings inside a text get a backslash, which reading
takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import expand, flat_bytes, text_slices

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)
FORMATTED = "conv_id long, text string, loss_spans array<struct<start: int, end: int>>"
TURNS = "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, n_chars long"


def escape(texts: pa.Array) -> pa.Array:
    """Add a backslash inside every `<|`, also where backslashes already stand between the two."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles stand on one line, so their line breaks are written as `\\n`."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo `escape_role`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(turns: pa.RecordBatch, firsts: np.ndarray) -> pa.RecordBatch:
    """Format whole conversations; `firsts` are the row numbers at which they start."""
    roles = pc.fill_null(turns["role"], "")
    texts = escape(pc.fill_null(turns["text"], ""))
    rows = len(turns)
    segments = [flat_bytes(pa.array([START])), flat_bytes(escape_role(roles)), flat_bytes(pa.array(["\n"])),
                flat_bytes(texts), flat_bytes(pa.array([END]))]
    sizes = np.stack([np.broadcast_to(np.diff(offsets), rows) for _, offsets in segments], axis=1)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    starts = ends - sizes
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for k, (data, offsets) in enumerate(segments):
        source = np.broadcast_to(offsets[:-1], rows)
        out[expand(starts[:, k], sizes[:, k])[1]] = data[expand(source, sizes[:, k])[1]]
    # Spans count code points, as string functions do: bytes that don't continue a character.
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    own = np.searchsorted(firsts, np.arange(rows), side="right") - 1
    begin = points[starts[firsts, 0]]
    learned = np.flatnonzero(pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays(
        [pa.array((points[x[learned, 3]] - begin[own[learned]]).astype(np.int32)) for x in (starts, ends)],
        ["start", "end"])
    bounds = np.searchsorted(own[learned], np.arange(len(firsts) + 1)).astype(np.int32)
    offsets = np.append(starts[firsts, 0], ends[-1, -1]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return pa.RecordBatch.from_arrays(
        [turns["conv_id"].take(pa.array(firsts)), text, pa.ListArray.from_arrays(pa.array(bounds), spans)],
        ["conv_id", "text", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, text and loss_spans of every conversation, its rows taken by turn.

    `loss_spans` are the code points of the escaped assistant texts. Rows with the same turn follow by
    role and text, repeated rows stay, missing roles and texts count as empty, and rows without
    conv_id form one conversation. A conversation is one value, so one task holds it; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last = None

        def done() -> Iterator[pa.RecordBatch]:
            if waiting:
                table = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                keys = pc.fill_null(table["conv_id"], -1 << 63).to_numpy()
                yield assemble(table, np.flatnonzero(np.append(True, keys[1:] != keys[:-1])))

        for part in text_slices(batches):
            keys = pc.fill_null(part["conv_id"], -1 << 63).to_numpy()
            # Rows before `cut` belong to conversations that end in this part.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or keys[0] != last:
                if cut:
                    waiting.append(part.slice(0, cut))
                yield from done()
                waiting = []
            waiting.append(part.slice(cut))
            last = keys[-1]
        yield from done()

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
               F.col("text").cast("string")]
    return (turns.select(*columns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and text under the loss mask as first given, and the length of the formatted text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part["text"].to_pylist()
            turns = [[{"role": unescape_role(role), "text": unescape(text)} for role, text in TURN.findall(t or "")]
                     for t in texts]
            learned = ["".join(unescape(t[s["start"]:s["end"]]) for s in spans or ())
                       for t, spans in zip(texts, part["loss_spans"].to_pylist())]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [part["conv_id"], pa.array(turns, kind), pa.array(learned, pa.string()),
                 pc.utf8_length(part["text"]).cast(pa.int64())], ["conv_id", "turns", "loss_text", "n_chars"])

    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(run, TURNS)
