"""Per-section token counts, computed by encoding each full document once.

Encoding sections separately gives wrong counts, because tokens merge across section boundaries.
Instead, the full text's tokens are joined to sections by character span within the encoding task,
so a document's counts sum to what a model would see and no shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from reelrank.llm.batches import (
    lengths_to_bounds,
    map_batches,
    find_segment_indices,
    concat_ranges,
    slice_text_batches,
    text_or_empty,
)
from reelrank.llm.tokenizing import OffsetEncoder

# How to attribute a token that crosses a boundary: to the section with its first character, to the
# section with most of its characters (ties go to the earlier one), or pro rata by character count.
ATTRIBUTION_RULES = ("first", "majority", "proportional")
COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "section": pa.int32(),
        "name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_tokens": pa.float64(),
        "n_crossing": pa.int64(),
        "doc_tokens": pa.int64(),
    }
)


def paragraph_sections(column: str = "text") -> Column:
    """Split text into lines, keeping line breaks: one ``heading``, then ``paragraph`` sections."""
    lines = regexp_extract_all(text_or_empty(column), lit(r"[^\n]*\n|[^\n]+"), lit(0))
    return transform(
        lines,
        lambda line, index: _make_section(
            when(index == 0, "heading").otherwise("paragraph"), line
        ),
    )


def field_sections(*columns: str, separator: str = "\n") -> Column:
    """Combine text columns into one document, with ``separator`` sections between them."""
    sections = []
    for column in columns:
        sections += [_make_section(lit("separator"), lit(separator))] * bool(sections)
        sections.append(_make_section(lit(column), text_or_empty(column)))
    return array(*sections)


def count_tokens(
    docs: DataFrame, sections: Column, rank_file: str, rule: str = "majority"
) -> DataFrame:
    """Return ``doc_id, section, name, start, end, n_tokens, n_crossing, doc_tokens`` per section.

    ``sections`` is an array of ``name, text`` structs whose texts concatenate to the document.
    ``n_tokens`` follows ``rule``, one of ``ATTRIBUTION_RULES``, and is an integer unless the rule
    is ``proportional``. ``n_crossing`` counts the tokens shared with another section.

    Null section text is treated as empty, and an empty section has no tokens. A document without
    sections gets one unnamed empty section. Rows are processed independently, including duplicates
    and rows with a null id. Empty input returns no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"Unknown rule {rule!r}; choose from {', '.join(ATTRIBUTION_RULES)}"
        )
    sectioned_docs = docs.select(col("doc_id").cast("long"), sections.alias("sections"))
    count_fn = partial(
        _count_section_tokens, encode=OffsetEncoder(rank_file), rule=rule
    )
    counts = map_batches(sectioned_docs, count_fn, COUNTS_SCHEMA)
    is_integral = rule != "proportional"
    return (
        counts.withColumn("n_tokens", col("n_tokens").cast("long"))
        if is_integral
        else counts
    )


def _make_section(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def _count_section_tokens(
    batches: Iterator[pa.RecordBatch], encode: OffsetEncoder, rule: str
) -> Iterator[tuple]:
    for batch in slice_text_batches(map(_with_full_text, batches)):
        sections = batch["sections"].flatten()
        section_counts = pc.list_value_length(batch["sections"]).to_numpy()
        # Use offsets into the slice's concatenated text, so one join covers all its documents.
        bounds = lengths_to_bounds(
            pc.utf8_length(sections.field("text")).fill_null(0).to_numpy()
        )
        doc_offsets = bounds[lengths_to_bounds(section_counts)[:-1]]
        token_spans = [np.array(encode(text)) for text in batch["text"].to_pylist()]
        doc_token_counts = np.array([spans.shape[1] for spans in token_spans])
        starts, ends = np.hstack(token_spans) + np.repeat(doc_offsets, doc_token_counts)
        doc_indices = np.repeat(np.arange(len(batch)), section_counts)
        yield (
            batch["doc_id"].take(doc_indices),
            concat_ranges(0, section_counts),
            sections.field("name"),
            bounds[:-1] - doc_offsets[doc_indices],
            bounds[1:] - doc_offsets[doc_indices],
            *_attribute_tokens(starts, ends, bounds, rule),
            doc_token_counts[doc_indices],
        )


def _with_full_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add each document's concatenated text and ensure it has at least one section."""
    sections = batch["sections"]
    counts = pc.list_value_length(sections).fill_null(0).to_numpy()
    padded_counts = np.maximum(counts, 1)
    indices = pa.array(
        concat_ranges(lengths_to_bounds(counts)[:-1], padded_counts),
        mask=np.repeat(counts == 0, padded_counts),
    )
    sections = sections.flatten().take(indices)
    names, texts = (pc.struct_field(sections, key) for key in ("name", "text"))
    offsets = lengths_to_bounds(padded_counts).astype(np.int32)
    texts = texts.fill_null("")
    sections = pa.StructArray.from_arrays([names, texts], ["name", "text"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "sections": pa.ListArray.from_arrays(offsets, sections),
            "text": pc.binary_join(pa.ListArray.from_arrays(offsets, texts), ""),
        }
    )


def _attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's attributed token count and its number of boundary-crossing tokens."""
    num_sections = len(bounds) - 1
    first_sections = find_segment_indices(bounds, starts)
    is_crossing = ends > bounds[first_sections + 1]
    contained_counts = np.bincount(first_sections[~is_crossing], minlength=num_sections)

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_sections = first_sections[is_crossing]
    sections_spanned = find_segment_indices(bounds, ends - 1) - first_sections + 1
    token_idx = np.repeat(np.arange(len(starts)), sections_spanned)
    section_idx = concat_ranges(first_sections, sections_spanned)
    overlap = np.minimum(ends[token_idx], bounds[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], bounds[section_idx])
    if rule == "proportional":
        weights = overlap / (ends - starts)[token_idx]
    else:
        priority_order = np.lexsort(
            (section_idx, -overlap * (rule == "majority"), token_idx)
        )
        weights = np.zeros(len(token_idx))
        weights[priority_order[lengths_to_bounds(sections_spanned)[:-1]]] = 1
    token_counts = contained_counts + np.bincount(
        section_idx, weights, num_sections
    ).astype(float)
    return token_counts, np.bincount(section_idx[overlap > 0], minlength=num_sections)
