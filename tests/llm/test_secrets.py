"""Test secret scanning against Python's `re` module. All credentials in this file are fake."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from offblock.llm.secrets.rules import RULES, Rule
from offblock.llm.secrets.scan import MASK, find_secrets, redact_secrets
from offblock.llm.secrets.trigram_index import build_index, find_candidates
from offblock.llm.secrets.trigram_query import MATCH_ALL, required_trigrams
from tests.llm.corpora import EDGE_CASE_ROWS, count_by_columns, documents, generate_text

HEX = "0123456789abcdef" * 2
SECRET_TEXTS = [
    f'😀 é token = "{HEX}" and PassWord:hunter2hunter2',
    "token=token = abcdefghij; secret=short; API_KEY':  'a+b/c_d.e=f-g apikey=12345678",
    f"AKIA{'A' * 11} AKIA{'B' * 12} xAKIAAKIA{'7' * 40}",
    f"{HEX[:-1]} {HEX}{HEX} {HEX.upper()}",
    f'﻿İİ Key toKen=notmatchedhere passwd="{HEX}"﻿￾ 𝒳 {HEX}',
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'a1' * 18} xoxb-0000000000-made-up sk_live_{'0' * 16} AIza{'x' * 35}",
    f"Authorization: Bearer eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9} db://user:made-up@host/name",
    " ".join(f"secret={n:08} 😀" for n in range(5000)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(SECRET_TEXTS, 60),
    (None, SECRET_TEXTS[0]),
    (-70, SECRET_TEXTS[1]),
    (60, SECRET_TEXTS[0]),
    (60, "the same id, but no secret"),
]


def reference_spans(text, rules=RULES):
    spans = [
        (match.start(), rule_index, match.end(), rule.kind, match.start(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((start, *rest) for start, _, *rest in sorted(spans))


def reference_redaction(text):
    characters = list(text or "")
    for _, end, _, start in reference_spans(text):
        characters[start:end] = "\x01" * (end - start)
    return text and re.sub("\x01+", MASK, "".join(characters))


def count_row_spans(spans_df):
    return Counter(
        (doc_id, tuple(map(tuple, spans))) for doc_id, spans in spans_df.collect()
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_spans_match_full_scan(spark):
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in ROWS)
    assert {span[2] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert count_row_spans(find_secrets(documents(spark, ROWS))) == expected


def test_redaction_masks_only_secret_spans(spark):
    input_df = documents(spark, ROWS).withColumn("n_chars", length("text").cast("long"))
    redacted_df = redact_secrets(input_df, length_column="n_chars")
    expected = [(doc_id, reference_redaction(text)) for doc_id, text in ROWS]
    assert redacted_df.dtypes == input_df.dtypes
    assert count_by_columns(redacted_df, "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    )
    assert not any(reference_spans(text) for _, text in expected)


def test_saved_index_supports_new_patterns(spark, tmp_path):
    rows = [
        (n, generate_text(n, 30) + (" Needle42" if n % 70 == 0 else ""))
        for n in range(-100, 200)
    ]
    build_index(documents(spark, rows)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rules = [Rule("needle", r"Needle\d+")]
    candidates_df = find_candidates(index_df, [required_trigrams(rules[0].pattern)])
    assert sorted(row.slot for row in candidates_df.collect()) == [-70, 0, 70, 140]
    spans_df = find_secrets(documents(spark, rows), rules, index_df)
    assert count_row_spans(spans_df) == Counter(
        (doc_id, reference_spans(text, rules)) for doc_id, text in rows
    )


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    spans_df = find_secrets(
        documents(spark, [(1, "a 1234"), (2, None)]), [Rule("pin", r"\d{4}")]
    )
    assert count_row_spans(spans_df) == Counter([(1, ((2, 6, "pin", 2),)), (2, ())])


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        (r"AKIA[A-Z0-9]+", "aki kia"),
        (r"ab[cd]e", "abc abd bce bde"),
        (r"(abc|xyz).*end", "abc xyz end"),
        (r"api_?key", "api pi_ i_k _ke pik ike key"),
        (r"abc|x", ""),
        (r"(abc)*", ""),
        (r"[0-9a-f]{32,}", ""),
        (r"\p{L}abc", ""),
        (r"[a[bc]]def", ""),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, trigrams):
    query = required_trigrams(pattern)
    assert query.trigrams() == set(trigrams.split())
    assert (query == MATCH_ALL) == (not trigrams)


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[a-d]", "[^a]", ".", "é", r"\d"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "{0,3}", "{1,2}", "{2}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        required_trigrams(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
