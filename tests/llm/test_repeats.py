import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import jobs
from postpulse.llm.repeats import remove_repeats, with_repeats
from postpulse.llm.suffix_sort import lcp_array, suffix_array
from tests.helpers import collect_sorted_tuples
from tests.llm.brute_force import find_repeated_spans, remove_spans
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_table,
)


def assert_repeats_match_reference(spark, rows, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            [{"start": start, "end": end} for start, end in spans],
            remove_spans(text, spans),
        )
        for (doc_id, _), text, spans in zip(
            rows, texts, find_repeated_spans(texts, options.get("length", 200))
        )
    ]
    assert collect_columns(
        with_repeats(make_documents_df(spark, rows), **options),
        "doc_id",
        "spans",
        "kept",
    ) == sort_rows(expected)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 97, 255]), st.booleans()), max_size=60),
    st.integers(1, 9),
)
def test_two_stage_sort_orders_any_subset_of_suffixes(flagged_bytes, depth):
    data = np.array([byte for byte, _ in flagged_bytes], np.uint8)
    mask = np.array([flag for _, flag in flagged_bytes], bool)
    sorted_positions = suffix_array(data, mask, depth)
    prefixes = [
        (data.tobytes() + bytes(depth))[pos : pos + depth] for pos in sorted_positions
    ]
    assert sorted(sorted_positions) == list(np.flatnonzero(mask))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert list(lcp_array(data, sorted_positions, depth)) == expected_lcp


def test_spans_are_exact_at_length_threshold_within_texts_and_on_edge_cases(spark):
    at_threshold, below_threshold, split_passage, repeated_passage = (
        generate_text(seed, 80)[:200] for seed in "abcd"
    )
    rows = [
        (1, f"<{at_threshold}>{below_threshold[:199]}!"),
        (2, f"[{at_threshold}]{below_threshold[:199]}?"),
        (3, split_passage[:100]),
        (4, split_passage[100:]),
        (5, split_passage),
        (6, f"{repeated_passage}+{generate_text(6, 9)}-{repeated_passage}"),
        (7, "ab" * 101),
        (8, "cd" * 100 + "c"),
        (9, "é" + "ü東" * 20 + at_threshold[:150] + "é"),
        (10, "©" + "ü東" * 20 + at_threshold[:150] + "è"),
    ]
    assert_repeats_match_reference(spark, rows + make_edge_case_rows())


def test_skewed_partition_from_frequent_passage_is_split_to_fit_block_size(
    spark, nothing_is_small
):
    frequent_passage = generate_text("common", 9)[:7]
    rows = [
        (
            n,
            generate_text(n, 6)
            + frequent_passage * (n % 3 == 0)
            + generate_text(-n, 6),
        )
        for n in range(150)
    ]
    assert_repeats_match_reference(
        spark,
        rows + [(None, "the same text, and no id")] * 60,
        length=12,
        block_windows=20,
    )


def test_remove_repeats_respects_character_boundaries_and_drops_only_emptied_rows(
    spark,
):
    shared_passage = generate_text("shared", 60)
    rows = [
        (1, f"un é{shared_passage}é fin"),
        (2, f"dos ©{shared_passage}è fin"),
        (3, f"{shared_passage}\n"),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    actual = collect_columns(
        remove_repeats(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == [(1, "un  fin"), (2, "dos  fin"), (4, None), (5, ""), (6, " ")]


def test_repeated_passages_job_matches_brute_force(spark, smallest_data):
    docs = read_parquet_table(smallest_data, "documents").to_pydict()
    texts = [text.encode() for text in docs["text"]]
    expected = [
        (
            doc_id,
            len(text),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remove_spans(text, spans)).hexdigest(),
        )
        for doc_id, text, spans in zip(
            docs["doc_id"], texts, find_repeated_spans(texts, 200)
        )
    ]
    assert collect_sorted_tuples(
        jobs.repeated_passages(spark, smallest_data)
    ) == sort_rows(expected)
