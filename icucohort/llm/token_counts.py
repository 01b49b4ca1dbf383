"""Token counts of document sections, from one encoding of the whole document.

Encoding sections on their own gives other tokens at their edges than the document has.
Here each document is encoded once; every token keeps the span it covers, and spans are
joined with the sections' spans. A token that crosses a boundary belongs to the section that
holds most of it, on a tie to the earlier one, so the counts add up to the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .bpe import ENCODED_ROWS, encoder, vocabulary
from .storage import in_batches


def attributed(lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of these cross a boundary.

    ``lengths`` are the tokens' lengths in order; ``bounds`` the sections' starts and the end.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends, "left") - 1
    owner = first.copy()
    crossing = np.flatnonzero(first != last)
    for t in crossing:
        inner = np.clip(bounds[first[t]:last[t] + 2], starts[t], ends[t])
        owner[t] = first[t] + np.diff(inner).argmax()
    n = len(bounds) - 1
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def section_bounds(text: bytes) -> np.ndarray:
    """Starts of the lines of a text, each with its line break, and the text's end."""
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return np.unique(np.concatenate(([0], starts, [len(text)])))


def section_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokens of every line of every whole document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``section`` (line number from 0), ``n_bytes``, ``n_tokens`` and ``n_crossing`` (those of its
    tokens that reach into another line). A null or empty text is one section without tokens.
    Repeated rows and rows without an id are kept; an empty table gives no rows.
    """
    spec = vocabulary(docs.sparkSession, tokenizer_path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec.value)
        size = np.array([len(s) for s in bpe.strings])
        for batch in batches:
            parts = []
            texts = batch.column(1).to_pylist()
            coded = (ids for some in batched(texts, ENCODED_ROWS) for ids in bpe.encode_all(some))
            for i, (text, ids) in enumerate(zip(texts, coded)):
                text = text or ""
                bounds = section_bounds(text.encode())
                if len(bounds) < 2:
                    parts.append(np.array([[i, 0, 0, 0, 0]]))
                    continue
                tokens, crossing = attributed(size[np.frombuffer(ids, "<u4")], bounds)
                n = len(tokens)
                parts.append(np.column_stack([np.full(n, i), np.arange(n), np.diff(bounds), tokens, crossing]))
            if parts:
                names = ["doc_id", "section", "n_bytes", "n_tokens", "n_crossing"]
                row, *counts = (pa.array(c) for c in np.concatenate(parts).T.astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *counts], names=names)

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return in_batches(rows, counted, "doc_id long, section long, n_bytes long, n_tokens long, n_crossing long")
