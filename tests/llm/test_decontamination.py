import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import jobs
from postpulse.llm.decontamination import decontaminate, normalise_text, with_matches
from postpulse.llm.edit_distance import (
    substring_distance,
    substring_distances,
    symbol_masks,
)
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_table,
)

BENCHMARK_ITEMS = {
    number: generate_text(f"item {number}", 8 + 12 * number) for number in range(4)
} | {4: generate_text(4, 12, "東京都大阪府😀")}


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def apply_random_edits(text, num_edits, rng):
    """Return `text` with `num_edits` random insertions, deletions or substitutions applied."""
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "q"), (1, ""), (1, "q")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=150))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert substring_distance(
        pattern, text
    ) == brute_force.compute_substring_edit_distance(pattern, text)
    short_pattern = (pattern * 64)[:64] if len(pattern) % 2 else pattern[:64]
    masks = [
        np.array([symbol_masks(short_pattern)[symbol]], np.uint64) for symbol in text
    ]
    assert substring_distances(np.array([len(short_pattern)]), masks)[
        0
    ] == brute_force.compute_substring_edit_distance(short_pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.1, 1 << 20), (0.03, 400), (0.3, 1 << 20)]
)
def test_matches_exactly_the_items_within_edit_budget(spark, error_rate, block_bytes):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for i in range(80):
        item = BENCHMARK_ITEMS[i % len(BENCHMARK_ITEMS)]
        edited_item = apply_random_edits(
            item,
            rng.choice(
                [
                    0,
                    *(
                        int(len(item) * error_rate) + extra_edits
                        for extra_edits in (0, 1, 3)
                    ),
                ]
            ),
            rng,
        )
        rows.append(
            (
                i,
                f"{generate_text(i, i % 3)} {edited_item.upper()} {generate_text(-i, i % 4)}",
            )
        )
    rows.append(
        (
            99,
            generate_text("haystack", 9_000)
            + ", "
            + BENCHMARK_ITEMS[2].replace(" ", " -\n"),
        )
    )
    budgets = {
        item_id: int(len(item) * error_rate)
        for item_id, item in BENCHMARK_ITEMS.items()
    }
    expected = []
    for doc_id, text in rows:
        normalised = normalise_text((text or "").encode())
        distances = {
            item_id: brute_force.compute_substring_edit_distance(item, normalised)
            for item_id, item in BENCHMARK_ITEMS.items()
        }
        matches = [
            {"item_id": item_id, "distance": distance, "budget": budgets[item_id]}
            for item_id, distance in distances.items()
            if distance <= budgets[item_id]
        ]
        if "ba" in normalised.split():
            matches.append({"item_id": 9, "distance": 0, "budget": 0})
        expected.append((doc_id, matches))
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (0, BENCHMARK_ITEMS[0]),
            (7, None),
            (8, ""),
            (9, "ba"),
        ],
    )
    result_df = with_matches(
        make_documents_df(spark, rows),
        benchmark_df,
        error_rate=error_rate,
        block_bytes=block_bytes,
    )
    assert collect_columns(result_df, "doc_id", "matches") == sort_rows(expected)


def test_short_items_match_only_on_word_boundaries(spark):
    # These questions and documents are synthetic test data.
    benchmark_df = make_benchmark_df(
        spark, [(1, "Who is Bako?"), (2, "東京はどこですか"), (3, "?!"), (4, "कम")]
    )
    cases = [
        ("who is bako", [1]),
        ("Q: WHO is\nBako? A: nobody", [1]),
        ("Who is Bakoni, and “who is Bako”", [1]),
        ("Who is Bakoni?", []),
        ("Sowho is Bako?", []),
        ("Who is Beko?", []),
        ("Who is", []),
        ("Bako?!", []),
        ("質問は東京はどこですかとwho is Bakoです", [1, 2]),
        ("बहुत कम है", [4]),
        ("कमी", []),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    expected = [
        (
            doc_id,
            [{"item_id": item_id, "distance": 0, "budget": 0} for item_id in item_ids],
        )
        for doc_id, (_, item_ids) in enumerate(cases)
    ]
    assert collect_columns(
        with_matches(docs_df, benchmark_df), "doc_id", "matches"
    ) == sort_rows(expected)
    assert collect_columns(decontaminate(docs_df, benchmark_df), "doc_id") == sort_rows(
        (doc_id,) for doc_id, matches in expected if not matches
    )


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    rows = [*make_edge_case_rows(), (1, f"Q: {BENCHMARK_ITEMS[1]}?")]
    docs_df = make_documents_df(spark, rows)
    clean_df = decontaminate(
        docs_df, make_benchmark_df(spark, [(None, BENCHMARK_ITEMS[1])])
    )
    assert collect_columns(clean_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )
    assert collect_columns(
        decontaminate(docs_df, make_benchmark_df(spark, [])), "doc_id", "text"
    ) == sort_rows(rows)


def test_benchmark_leaks_job_finds_all_exact_matches_without_shuffle(
    spark, sample_data
):
    docs, items = (
        read_parquet_table(sample_data, name).to_pylist()
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    leaks_df = jobs.benchmark_leaks(spark, sample_data)
    actual = {row[:2] for row in collect_sorted_tuples(leaks_df)}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
