"""Test sequence packing against a sequential best-fit decreasing reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from offblock.llm.packing.best_fit import best_fit_decreasing
from offblock.llm.packing.sequences import assemble_sequences, chunk_documents, pack
from tests.llm.corpora import EDGE_CASE_ROWS, count_by_columns, documents, generate_text

END, CAPACITY = 2, 64
ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_text(n, n % 50)) for n in range(200)),
    *((400 + n, " a" * n) for n in (62, 63, 64, 127)),
]


def reference_bin_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_bin_loads(placements):
    """Return sorted bin loads, asserting that bin IDs and offsets are contiguous from 0."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.fixture(scope="module")
def packed(spark, tokenizer):
    return pack(
        chunk_documents(documents(spark, ROWS), tokenizer, END, CAPACITY), CAPACITY
    )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100, 1024])
def test_plan_matches_sequential_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        candidate_lengths = [
            rng.randint(1, capacity) for _ in range(rng.randint(1, 60))
        ]
        lengths = rng.choices(candidate_lengths, k=rng.randint(0, 200))
        placements = [
            (
                run.first_bin + bin_index,
                run.first_offset + item_index * run.length,
                run.length,
            )
            for run in best_fit_decreasing(Counter(lengths), capacity)
            for bin_index, item_index in (
                divmod(n, run.per_bin) for n in range(run.items)
            )
        ]
        assert get_contiguous_bin_loads(placements) == reference_bin_loads(
            lengths, capacity
        )


def test_plan_stays_small_for_a_trillion_items():
    rng = random.Random(0)
    counts = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    plan = list(best_fit_decreasing(counts, 1024))
    assert sum(run.items for run in plan) == sum(counts.values())
    assert len(plan) < 5000


def test_chunks_cover_each_document_with_partial_chunk_first(packed, library_tokenizer):
    expected = Counter()
    for doc_id, text in ROWS:
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            END,
        ]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -CAPACITY))
        ):
            start = max(end - CAPACITY, 0)
            chunk_bytes = np.array(token_ids[start:end], "<u4").tobytes()
            expected[doc_id, chunk_index, start, end - start, chunk_bytes] += 1
    assert (
        count_by_columns(packed, "doc_id", "piece", "start", "length", "ids")
        == expected
    )


def test_sequences_are_contiguous_and_match_reference_loads(packed):
    placements = packed.select("sequence_id", "offset", "length").collect()
    assert get_contiguous_bin_loads(placements) == reference_bin_loads(
        [row.length for row in placements], CAPACITY
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(packed):
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in packed.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_placements_are_independent_of_partitioning_and_extra_columns(spark, packed):
    columns = ("doc_id", "piece", "length", "sequence_id", "offset")
    conflicting_columns_df = packed.repartition(7).selectExpr(
        "*", "1 AS row", "2 AS salt", "3 AS items"
    )
    repacked_df = pack(conflicting_columns_df, CAPACITY)
    assert count_by_columns(repacked_df, *columns) == count_by_columns(packed, *columns)
    assert set(count_by_columns(repacked_df, "row", "salt", "items")) == {(1, 2, 3)}


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack(chunk_documents(documents(spark, []), tokenizer, END)).collect() == []


def test_rejects_chunk_exceeding_capacity(packed):
    with pytest.raises(ValueError, match="lengths must be"):
        pack(packed, CAPACITY - 1)
