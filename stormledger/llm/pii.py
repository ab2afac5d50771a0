"""Detect and redact personally identifiable information (PII), including obfuscated forms.

Detection runs on both the original and the deobfuscated text, and spans from the latter are mapped
back to offsets in the original. Detection and redaction each take a single pass with no shuffle.
"""

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import from_arrow_type

from stormledger.llm import columns
from stormledger.llm.batches import decode_utf8
from stormledger.llm.deobfuscation import DeobfuscatedText
from stormledger.llm.identifiers import PII_TYPES, Span, find_identifiers
from stormledger.workspace import register_pickle_by_value

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}

register_pickle_by_value(__name__)


def _is_covered(span: Span, plain_spans: list[Span]) -> bool:
    """Return whether one of the sorted ``plain_spans`` has the same kind and contains ``span``."""
    index = bisect_right(plain_spans, span[:2], key=lambda other: other[:2])
    return (
        index > 0
        and plain_spans[index - 1].kind == span.kind
        and plain_spans[index - 1].end >= span.end
    )


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return (kind, start, end, disguised) per identifier, sorted by start, then ``PII_TYPES`` order.

    Spans found in the original text are always kept, even if an obfuscated span extends past them.
    """
    plain_spans = sorted(find_identifiers(text))
    spans = [(*span, False) for span in plain_spans]
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text.lower():
        for kind, start, end in find_identifiers(deobfuscated.text):
            if not _is_covered(
                span := Span(kind, *deobfuscated.source_span(start, end)), plain_spans
            ):
                spans.append((*span, True))
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]))


def redacted(text: str) -> str:
    """Replace each identifier with a tag such as ``[EMAIL]``; overlapping spans share one tag."""
    segments, cursor = [], 0
    for kind, start, end, _ in personal_spans(text):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def _apply_text_udf(func, result_type: pa.DataType) -> Column:
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in decode_utf8(texts)], result_type)

    return arrow_udf(apply_to_batch, from_arrow_type(result_type))(columns.text_bytes())


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the :func:`personal_spans` of each full text.

    Offsets are in code points, and null or empty text has no spans. Rows are processed
    independently, regardless of id. An existing ``spans`` column is replaced.
    """
    return docs.withColumn(
        "spans", _apply_text_udf(personal_spans, pa.list_(pa.struct(_SPAN_FIELDS)))
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Apply :func:`redacted` to the ``text`` column, preserving nulls."""
    redacted_text = _apply_text_udf(redacted, pa.string())
    return docs.withColumn("text", when(col("text").isNotNull(), redacted_text))
