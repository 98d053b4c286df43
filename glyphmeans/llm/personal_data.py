"""PII detection using validated regex matches, plus a trained tagger for the formats they miss."""

import ipaddress
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, raise_error, when, xxhash64

from glyphmeans.llm.batches import broadcast_model, map_slices
from glyphmeans.llm.corpus import text_or_empty
from glyphmeans.llm.crf import Span, Tagger, fit_tagger

# (*SKIP) prevents a failed match from being retried at every character of the run.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(*SKIP)(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MAX_KINDS = 32

# Cheap prefilters: each full pattern runs only on texts that match its prefilter.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9]",
    "phone": r"\+[0-9]",
}
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_MAX_EXAMPLE_CHARACTERS = 10_000


def train_tagger(
    labelled: DataFrame, max_examples: int = 5000, epochs: int = 4
) -> Tagger:
    """Train the tagger on ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Uses at most ``max_examples`` rows, sampled and ordered by hash. Each example should be a
    sentence or paragraph; one over 10,000 characters raises an error. Null texts and spans with
    null fields are skipped, and a tagger trained without any spans predicts none.
    """
    length_error = raise_error(lit("Cut the labelled texts into shorter examples"))
    sample = (
        labelled.filter(col("text").isNotNull())
        .select(
            when(length("text") > _MAX_EXAMPLE_CHARACTERS, length_error)
            .otherwise(col("text"))
            .alias("text"),
            "spans",
        )
        .orderBy(xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    raw_spans = [
        [(span.kind, span.start, span.end) for span in row.spans or [] if span]
        for row in sample
    ]
    spans = [
        [span for span in row_spans if None not in span] for row_spans in raw_spans
    ]
    if len({kind for row_spans in spans for kind, _, _ in row_spans}) > MAX_KINDS:
        raise ValueError(f"A tagger knows at most {MAX_KINDS} kinds of spans")
    return fit_tagger([row.text for row in sample], spans, epochs)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start, then in ``PATTERNS`` order.

    Each span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), and a
    ``by_pattern`` flag. Each pattern yields its leftmost non-overlapping matches, excluding those
    that fail validation, such as a card number with a bad check digit. Tagger spans are added if
    they pass the same validation and overlap no valid pattern match. A null text has no spans.
    Rows are processed independently, regardless of id; other columns are ignored.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)
    return map_slices(
        _select_texts(docs),
        partial(_find, broadcast_tagger),
        f"doc_id bigint, spans {_SPANS_SCHEMA}",
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with PII replaced by tags such as ``<EMAIL>``."""
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def redact_batch(batch: pa.RecordBatch) -> list:
        ids, spans_by_row = _find(broadcast_tagger, batch)
        return [
            ids,
            [
                "".join(_mask_spans(*row))
                for row in zip(batch["text"].to_pylist(), spans_by_row)
            ],
        ]

    return map_slices(_select_texts(docs), redact_batch, "doc_id bigint, text string")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), text_or_empty())


def _mask_spans(text: str, spans: list[tuple]) -> Iterator[str]:
    offset = 0
    for kind, start, end, _ in spans:
        if start >= offset:
            yield f"{text[offset:start]}<{kind.upper()}>"
        offset = max(offset, end)
    yield text[offset:]


def _find(tagger: Broadcast, batch: pa.RecordBatch) -> list:
    texts = batch["text"]
    spans_by_row = [[] for _ in range(len(batch))]
    for kind, pattern in PATTERNS.items():
        matcher = regex.compile(pattern)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERNS[kind])
        ):
            matches = matcher.finditer(texts[row].as_py())
            spans_by_row[row] += [
                (kind, *match.span(), True)
                for match in matches
                if _is_plausible(kind, match[0])
            ]
    for row, predictions in groupby(tagger.value.spans(texts), itemgetter(0)):
        spans_by_row[row] += list(
            _filter_tagger_spans(
                texts[row].as_py(), spans_by_row[row], map(itemgetter(1), predictions)
            )
        )
    return [
        batch["doc_id"],
        [sorted(spans, key=itemgetter(1)) for spans in spans_by_row],
    ]


def _filter_tagger_spans(
    text: str, pattern_spans: list[tuple], tagger_spans: Iterator[Span]
) -> Iterator[tuple]:
    is_covered = np.zeros(len(text), bool)
    for _, start, end, _ in pattern_spans:
        is_covered[start:end] = True
    for kind, start, end in tagger_spans:
        if not is_covered[start:end].any() and _is_plausible(kind, text[start:end]):
            yield kind, start, end, False


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "email":
        return bool(regex.search(r"(?i)@|\bat\b", value))
    if kind == "ip":
        try:
            return bool(
                ipaddress.ip_address(regex.sub(r"\b0+(?=[0-9])", "", value)).version
            )
        except ValueError:
            return False
    digits = [int(character) for character in value if "0" <= character <= "9"]
    if kind == "card":
        luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            14 <= len(digits) <= 19 and (luhn_doubled_sum + sum(digits[::-2])) % 10 == 0
        )
    return kind != "phone" or 10 <= len(digits) <= 15
