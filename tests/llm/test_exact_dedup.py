"""Test exact deduplication against a pure Python reference, including hash collisions."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lower

from offblock.llm.dedup.exact import drop_exact_duplicates, duplicate_groups, md5_digest
from tests.llm.corpora import EDGE_CASE_ROWS, count_by_columns, documents, null_last

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "a b c"),
    (21, "abc"),
    (22, "a\tb\n\nc"),
    (23, " a b c"),
    (24, "A b c"),
    (25, "a bc"),
    *((100 + n, "one text very often") for n in range(300)),
]
COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def colliding_digest(content):
    return md5_digest((length(content) % 2).cast("string"))


def get_ranked_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), null_last(row[0]))
    ):
        groups[b"".join((text or "").encode().split())].append((doc_id, text))
    return groups


@pytest.mark.parametrize("digest", [md5_digest, colliding_digest])
def test_groups_duplicates_by_normalized_bytes(spark, digest):
    expected = Counter(
        (doc_id, group[0][0], len(group), rank == 0, sha256(content).hexdigest())
        for content, group in get_ranked_groups(ROWS).items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert (
        count_by_columns(
            duplicate_groups(documents(spark, ROWS), digest=digest), *COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("digest", [md5_digest, colliding_digest])
def test_keeps_one_row_per_group_and_preserves_schema(spark, digest):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(input_df, digest=digest)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = Counter(group[0] for group in get_ranked_groups(ROWS).values())
    assert count_by_columns(deduplicated_df, "doc_id", "text") == expected


def test_supports_custom_normalization(spark):
    input_df = documents(spark, [(1, "Abc"), (2, "aBC"), (3, "a bc")])
    assert count_by_columns(
        drop_exact_duplicates(input_df, normalise=lower), "doc_id"
    ) == {(1,): 1, (3,): 1}


def test_empty_input_returns_no_rows(spark):
    assert duplicate_groups(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
