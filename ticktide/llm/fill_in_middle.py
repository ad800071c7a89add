"""Rearranges documents so that a model learns to fill in a missing middle.

Two cuts between tokens part a text into prefix, middle and suffix. Most texts that are
cut come out as suffix, prefix, middle, the others as prefix, suffix, middle, each part
after its mark.

*Displacement scatter.* All texts of a batch lie in one array of bytes. A scan finds the
ends of tokens, and with them the cuts. Every part moves as a whole, so its first byte gets
the difference between its own shift and that of the part before; the running sum of these
differences is the shift of every byte. One scatter then writes the output of the whole
batch. Restoring finds the marks, derives the same shifts and gathers the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticktide.llm.common import with_arrow_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a mark
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
# Order of prefix (0), middle (1) and suffix (2) in each form's output.
_ORDER = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARKS = np.array([list(PREFIX), list(MIDDLE), list(SUFFIX)], np.uint8)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow column of texts, and where each text starts and ends; null: empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def _texts_of(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [
        None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _mark_places(data: np.ndarray, starts: np.ndarray, letter: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``<``, ``letter``, ``>`` stand within one text, and in which text."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    at = at[(data[at + 1] == letter) & (data[at + 2] == ord(">"))]
    text = np.searchsorted(starts, at, side="right") - 1
    inside = at + MARK <= starts[text + 1]
    return at[inside], text[inside]


def _shifts(size: int, parts: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """How far each byte moves, if the parts that start at ``parts`` move by ``moved``."""
    differences = np.zeros(size + 1, np.int64)
    np.add.at(differences, parts, np.diff(moved, prepend=0))
    return np.cumsum(differences[:size])


def _arrange(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, shares: tuple[int, int]
             ) -> tuple[np.ndarray, ...]:
    """Output, its starts, tokens, form (0 plain, 1 psm, 2 spm) and characters of two parts."""
    texts, size = len(starts) - 1, len(data)
    blank = _BLANK[data]
    last = np.zeros(size, bool)
    last[starts[1:][starts[1:] > starts[:-1]] - 1] = True
    ends = np.flatnonzero(last | (~blank & np.append(blank[1:], True))) + 1
    before = np.searchsorted(ends, starts, side="right")  # tokens before each text
    tokens = np.diff(before)

    marked = np.zeros(texts, bool)
    for mark in _MARKS:
        marked[_mark_places(data, starts, mark[1])[1]] = True
    plain = (tokens == 0) | marked | (hashes[:, 2] % 100 >= shares[0])
    form = np.where(plain, 0, np.where(hashes[:, 3] % 100 < shares[1], 2, 1))

    cuts = np.sort(hashes[:, :2] % (tokens + 1)[:, None], axis=1)
    places = np.concatenate([starts[:1], ends])
    cuts = np.where(cuts == 0, starts[:-1, None], places[before[:-1, None] + cuts])
    cuts[plain] = starts[1:][plain][:, None]  # all prefix
    bounds = np.column_stack([starts[:-1], cuts, starts[1:]])
    lengths = np.diff(bounds, axis=1)

    out_starts = np.concatenate([[0], np.cumsum(lengths.sum(axis=1) + np.where(plain, 0, 3 * MARK))])
    target = np.repeat(out_starts[:-1, None], 3, axis=1)  # where each part's text begins
    out = np.empty(out_starts[-1], np.uint8)
    for number, order in enumerate(_ORDER.values(), 1):
        rows = np.flatnonzero(form == number)
        at = out_starts[rows]
        for part in order:
            out[at[:, None] + np.arange(MARK)] = _MARKS[part]
            target[rows, part] = at + MARK
            at = at + MARK + lengths[rows, part]
    shift = _shifts(size, bounds[:, :3].ravel(), (target - bounds[:, :3]).ravel())
    out[np.arange(size) + shift] = data

    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return out, out_starts, tokens, form, np.diff(characters[bounds], axis=1)[:, :2]


def _restore(data: np.ndarray, starts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``_arrange`` made ``data`` of, and their starts."""
    texts = len(starts) - 1
    cut = form > 0
    marks = np.repeat(starts[:-1, None], 3, axis=1)  # where each part's mark stands
    for part, mark in enumerate(_MARKS):
        at, text = _mark_places(data, starts, mark[1])
        marks[text[cut[text]], part] = at[cut[text]]
    first = np.where(cut[:, None], marks + MARK, starts[:-1, None])
    lengths = np.zeros((texts, 3), np.int64)
    lengths[~cut, 0] = np.diff(starts)[~cut]
    for number, order in enumerate(_ORDER.values(), 1):
        rows = form == number
        for part, following in zip(order, (*order[1:], None), strict=True):
            end = starts[1:] if following is None else marks[:, following]
            lengths[rows, part] = (end - first[:, part])[rows]
    bounds = np.concatenate([[0], np.cumsum(lengths.ravel())])
    shift = _shifts(int(bounds[-1]), bounds[:-1], first.ravel() - bounds[:-1])
    return data[np.arange(bounds[-1]) + shift], bounds[::3]


def rearrange(docs: DataFrame, seed: int = 42, cut_percent: int = 50, suffix_first_percent: int = 80
              ) -> DataFrame:
    """Adds ``n, form, prefix_chars, middle_chars, output`` to each row of ``docs`` (``doc_id, text``).

    ``n`` counts tokens: words with the white space before them, and white space at the end.
    ``form`` is ``spm``, ``psm`` or, where a text stays as it is, ``plain``: null texts (which
    count as empty), texts that hold one of the marks, and all but ``cut_percent`` of the others.
    Cuts depend on ``seed`` and ``doc_id`` alone, so repeated rows come out alike; a null
    ``doc_id`` counts as an empty one. Texts of any length are cut as a whole.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    hashes = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    added = StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        data, starts = _bytes_of(batch["text"])
        drawn = np.asarray(batch["__hashes"].flatten(), np.int64).reshape(-1, 4)
        out, out_starts, tokens, form, chars = _arrange(data, starts, drawn, (cut_percent, suffix_first_percent))
        names = pa.array(["plain", *_ORDER]).take(pa.array(form))
        return [pa.array(tokens, pa.int64()), names,
                *[pa.array(chars[:, i], pa.int64(), mask=form == 0) for i in range(2)],
                _texts_of(out, out_starts)]

    return with_arrow_columns(docs.withColumn("__hashes", hashes), "text", added, columns).drop("__hashes")


def restore(arranged: DataFrame) -> DataFrame:
    """Adds ``restored``, the text that each row's ``output`` and ``form`` were made of."""
    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        form = np.asarray(pa.compute.index_in(batch["form"], pa.array(["plain", *_ORDER])), np.int64)
        return [_texts_of(*_restore(*_bytes_of(batch["output"]), form))]

    return with_arrow_columns(arranged, "output", StructType.fromDDL("restored string"), columns)
