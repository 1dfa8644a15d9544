"""Scan documents for secrets using only built-in Spark functions.

A rule with required trigrams is evaluated only on the candidates returned by the trigram index.
Other rules run on every document. Documents that the Bloom filter rules out are not shuffled.

Each row is scanned independently and produces one output row, even if its id is null or
duplicated. A null text has no secrets. Empty input produces an empty result.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_add,
    when,
    zip_with,
)

from offblock.functions.columns import alias_columns, unique_column_name
from offblock.llm.secrets.rules import RULES, Rule
from offblock.llm.secrets.trigram_index import (
    build_index,
    find_candidates,
    doc_id_to_slot,
)
from offblock.llm.secrets.trigram_query import MATCH_ALL, required_trigrams
from offblock.llm.text import null_to_empty, bind_once
from offblock.operators.joins import KeyBloomFilter
from offblock.sources.tables import checkpoint_dataframe

MASK = "[REDACTED]"


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and `spans` (`start`, `end`, `kind`, `secret_start`) for every row.

    A span covers the full match; the secret itself may be only a suffix of it. Offsets are 0-based
    code points and the end is exclusive. Spans are sorted by start, then by rule order, and spans
    from different rules may overlap. `index` is an optional precomputed `build_index` result for
    the documents.
    """
    spans = transform("spans", lambda span: span.dropFields("rule"))
    return _scan_documents(documents, rules, index).select(
        "row.doc_id", spans.alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    mask: str = MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret or run of overlapping secrets with `mask`, keeping all rows and columns.

    Rows without secrets are unchanged, including those with null text. In redacted rows,
    `length_column`, if given, is set to the length of the masked text in code points.
    """
    spans_column = unique_column_name(documents, "spans")
    text, spans = col("text"), col(spans_column)
    result = _scan_documents(documents, rules, index).select(
        "row.*", col("spans").alias(spans_column)
    )
    masked = when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)
    result = result.withColumn("text", masked)
    if length_column:
        length = when(size(spans) > 0, F.length(text)).otherwise(col(length_column))
        result = result.withColumn(length_column, length)
    return result.drop(spans_column)


def _scan_documents(
    documents: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a `row` struct with its sorted `spans`."""
    queries = [required_trigrams(rule.pattern) for rule in rules]
    index_queries = [query for query in queries if query != MATCH_ALL]
    candidates = checkpoint_dataframe(
        find_candidates(
            build_index(documents) if index is None else index, index_queries
        )
    )

    rows = documents.select(
        *alias_columns(slot=doc_id_to_slot(col("doc_id")), row=struct("*"))
    )
    bloom_hits, bloom_misses = KeyBloomFilter(candidates, col("slot")).split(
        rows, col("slot")
    )
    rows = bloom_hits.join(candidates, "slot", "left").unionByName(
        bloom_misses, allowMissingColumns=True
    )

    spans_per_rule = []
    for rule_idx, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        spans = _find_spans(null_to_empty("row.text"), rule, rule_idx)
        if query != MATCH_ALL:
            spans = when(array_contains("meets", index_queries.index(query)), spans)
        spans_per_rule.append(coalesce(spans, array()))
    return rows.select("row", sort_array(concat(*spans_per_rule)).alias("spans"))


def _find_spans(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Return the spans that the rule matches in the text, or null if nothing matches.

    Spark does not report the offsets of all matches, so they are computed as a prefix sum over the
    lengths of the matches and the gaps between them.
    """

    def build_span(capture: Column, end: Column) -> Column:
        start, secret_start = (
            end - F.length(capture[field]) for field in ("match", "secret")
        )
        sort_keys = alias_columns(start=start, rule=lit(rule_idx))
        return struct(
            *sort_keys,
            *alias_columns(end=end, kind=lit(rule.kind), secret_start=secret_start)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        secrets = regexp_extract_all(text, lit(rule.pattern), rule.group)
        captures = arrays_zip(matches.alias("match"), secrets.alias("secret"))
        spans = zip_with(captures, _prefix_scan(end_deltas, try_add), build_span)
        valid_spans = F.filter(
            spans, lambda s: s["end"] - s["secret_start"] >= rule.min_length
        )
        return when(size(matches) > 0, valid_spans)

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of non-negative numbers in O(log n) passes."""

    def scan_step(values: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            values, lambda x, i: combine(x, coalesce(get(values, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(exponents, values, scan_step)

    return bind_once(numbers, scan)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text segments outside any secret, using the mask as the separator.

    Segments are sliced from UTF-32, whose fixed width allows random access by code point.
    """
    secrets = array_sort(
        spans, lambda left, right: left["secret_start"] - right["secret_start"]
    )
    starts = concat(array(lit(0)), _prefix_scan(secrets["end"], greatest))
    ends = concat(secrets["secret_start"], array(F.length(text)))
    segments = F.filter(
        zip_with(
            starts,
            ends,
            lambda start, end: struct(*alias_columns(at=start, size=end - start)),
        ),
        lambda segment, i: (segment["size"] > 0) | (i == 0) | (i == size(spans)),
    )

    def decode_segment(utf32_text: Column, segment: Column) -> Column:
        segment_bytes = substring(
            utf32_text, 4 * segment["at"] + 1, 4 * segment["size"]
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve the text's own.
        return decode(concat(lit(BOM_UTF32_BE), segment_bytes), "UTF-32")

    def extract_segments(utf32_text: Column) -> Column:
        return transform(segments, lambda segment: decode_segment(utf32_text, segment))

    return array_join(bind_once(encode(text, "UTF-32"), extract_segments), mask)
