"""Token counts per section or field that sum to the count for the whole document.

Encoding sections separately gives wrong counts because tokens can span section boundaries. Instead,
each document is encoded once in full, and its tokens' character spans are interval-joined to its
sections within the task, so no shuffle is needed. A token that crosses a boundary is attributed to
one section according to the rule:

- ``first``: the section containing its first character;
- ``last``: the section containing its last character;
- ``most``: the section containing most of its characters, with ties going to the earlier one.

See `wordvote.llm.documents` for how malformed rows are handled. Every document produces at least
one row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.llm.documents import select_document_texts
from wordvote.llm.encoding import sanitize_text, load_encoder
from wordvote.ragged import lengths_to_offsets, concat_ranges
from wordvote.tasks import Columns, map_chunks

ATTRIBUTION_RULES = ("first", "last", "most")

_Section = tuple[str | None, int, int]
_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)


def attribute_tokens(
    docs: DataFrame, tokenizer: str, sections_col: str | None = None, rule: str = "most"
) -> DataFrame:
    """Count the tokens in each section of each document.

    Returns one row per section: doc_id, section, name, start, end, n_tokens, n_crossing and
    doc_tokens. ``n_crossing`` counts the tokens that a section shares with another, regardless of
    which one they are attributed to.

    ``sections_col`` names a column of arrays of (name, start, end), with offsets in code points.
    Sections are clipped to the text, an overlap belongs to the section that starts first, sections
    with a null start or end are ignored, and gaps are reported with a null name. By default each
    line, including its line feed, is a section.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    extra_cols = [F.col(sections_col).alias("sections")] if sections_col else []
    texts = select_document_texts(docs, *extra_cols).withColumn(
        "text", sanitize_text("text")
    )
    return map_chunks(
        texts, partial(_attribute_batch, tokenizer=tokenizer, rule=rule), _COUNTS_SCHEMA
    )


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate fields into doc_id, text and ``sections`` (one per field). Nulls become empty."""
    values = [sanitize_text(field) for field in fields]
    widths = (F.length(value) + len(separator) for value in values)
    sections = (
        F.struct(
            F.lit(name).alias("name"),
            start.alias("start"),
            (start + F.length(value)).alias("end"),
        )
        for name, value, start in zip(
            fields, values, accumulate(widths, initial=F.lit(0))
        )
    )
    text = F.concat_ws(separator, *values)
    return records.select(
        "doc_id", text.alias("text"), F.array(*sections).alias("sections")
    )


def _attribute_batch(batch: pa.RecordBatch, tokenizer: str, rule: str) -> Columns:
    texts = batch["text"].to_pylist()
    if "sections" in batch.column_names:
        sections_with_lengths = zip(batch["sections"].to_pylist(), map(len, texts))
        doc_sections = [
            list(_fill_section_gaps(sections or [], n_chars))
            for sections, n_chars in sections_with_lengths
        ]
    else:
        doc_sections = list(map(_split_line_sections, texts))
    n_sections = np.array(list(map(len, doc_sections)))
    names, starts, ends = zip(
        *(section for sections in doc_sections for section in sections)
    )

    # Use offsets into the concatenated texts so that one interval join covers the whole batch.
    text_starts = lengths_to_offsets(list(map(len, texts)))[:-1]
    bounds = np.insert(np.repeat(text_starts, n_sections) + ends, 0, 0)
    token_starts, token_ends = load_encoder(tokenizer).spans(batch["text"])
    doc_offsets = np.repeat(text_starts, token_starts.lengths)
    # A zero-length token is assigned to the preceding character, if there is one.
    last_chars = np.maximum(token_ends.values - 1, 0)
    first_chars = np.minimum(token_starts.values, last_chars)
    n_tokens, n_crossing = _allocate_spans(
        first_chars + doc_offsets, last_chars + 1 + doc_offsets, bounds, rule
    )
    return {
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_sections),
        "section": concat_ranges(0, n_sections),
        "name": names,
        "start": starts,
        "end": ends,
        "n_tokens": n_tokens,
        "n_crossing": n_crossing,
        "doc_tokens": np.repeat(token_starts.lengths, n_sections),
    }


def _allocate_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count the attributed and the boundary-crossing spans for each interval between ``bounds``."""
    interval_ids = np.searchsorted(bounds, starts, side="right") - 1
    n_crossing = np.zeros(len(bounds) - 1, np.int64)
    for token in np.flatnonzero(ends > bounds[1:][interval_ids]):
        first = interval_ids[token]
        stop = np.searchsorted(bounds, ends[token])
        overlaps = np.diff(
            np.clip(bounds[first : stop + 1], starts[token], ends[token])
        )
        n_crossing[first:stop] += overlaps > 0
        interval_ids[token] += {
            "first": 0,
            "last": len(overlaps) - 1,
            "most": overlaps.argmax(),
        }[rule]
    return np.bincount(interval_ids, minlength=len(n_crossing)), n_crossing


def _split_line_sections(text: str) -> list[_Section]:
    lengths = (len(line) + 1 for line in text.removesuffix("\n").split("\n"))
    bounds = pairwise(accumulate(lengths, initial=0))
    return [("line", start, min(end, len(text))) for start, end in bounds]


def _fill_section_gaps(
    sections: Sequence[dict | None], n_chars: int
) -> Iterator[_Section]:
    """Yield the sections sorted and clipped to the text, filling gaps with unnamed sections."""
    valid_sections = [
        s for s in sections if s and s["start"] is not None and s["end"] is not None
    ]
    prev_end = 0
    for section in sorted(
        valid_sections, key=lambda section: (section["start"], section["end"])
    ):
        start = min(max(section["start"], prev_end), n_chars)
        if start > prev_end:
            yield None, prev_end, start
        prev_end = min(max(section["end"], start), n_chars)
        yield section["name"], start, prev_end
    if prev_end < n_chars or not valid_sections:
        yield None, prev_end, n_chars
