import math
import time
import tracemalloc
import zlib
from collections import Counter
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm import context_counts, context_mixing, jobs, jobs_sql, word_counts
from postpulse.llm.context_counts import Counts
from postpulse.llm.context_mixing import (
    ContextMixer,
    Contexts,
    MixerState,
    Predictions,
    code_lengths,
    normalise_text,
)
from postpulse.llm.hashing import HashIndex
from postpulse.llm.word_counts import WordCounts
from postpulse.sources.scratch import releasing_shuffles, saved
from tests.helpers import get_physical_plan, records
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_table,
)

WORD_METRIC_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture(scope="module")
def table():
    return Contexts().count(
        [normalise_text(generate_text(seed, 300).encode()) for seed in range(20)]
    )


def bits(texts, table, weight=0.25):
    initial_state = MixerState(
        np.full((4, 5, 8), weight, np.float32), np.ones(12, np.float32)
    )
    return code_lengths(texts, Contexts(), [table], initial_state)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_shuffle_file_sizes(spark):
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def assert_word_metrics(actual, docs, training_ids):
    with duckdb.connect() as conn:
        conn.register("documents", docs)
        conn.register(
            "training", pa.table({"doc_id": pa.array(training_ids, pa.int64())})
        )
        expected = sort_rows(conn.sql(jobs_sql.WORD_COUNT_SCORES_SQL).fetchall())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize("length", [0, 5, 128, 300])
def test_next_byte_probabilities_sum_to_one(table, length):
    prefix = generate_text("context", 99).encode()[:length]
    extended_code_lengths = bits([prefix + bytes([byte]) for byte in range(256)], table)
    assert (
        2 ** (bits([prefix], table)[0] - extended_code_lengths)
    ).sum() == pytest.approx(1, abs=1e-3)


def test_mixer_adapts_within_a_text_but_not_across_texts(table):
    text = generate_text("new", 3_000).encode()[:12_800]
    full_bits, first_half_bits, second_half_bits = bits(
        [text, text[:6_400], text[6_400:]], table, weight=0.0
    )
    assert full_bits < first_half_bits + second_half_bits - 100
    assert bits([text[:6_400]], table, weight=0.0)[0] == pytest.approx(
        first_half_bits, rel=1e-6
    )


def test_in_distribution_text_costs_fewer_bits_and_edge_cases_have_finite_scores(spark):
    model = ContextMixer.fit(
        make_documents_df(
            spark,
            [(n, generate_text(n, 200)) for n in range(60)] + make_edge_case_rows()[:5],
        )
    )
    actual = collect_columns(
        model.score(make_documents_df(spark, make_edge_case_rows())),
        "doc_id",
        "score",
        "bits_per_byte",
    )
    scores = {doc_id: metrics for doc_id, *metrics in actual}
    assert len(actual) == len(make_edge_case_rows()) and all(
        -math.inf < score < 0 for _, score, _ in actual
    )
    assert scores[900] == scores[901] == scores[902]
    assert scores[905][1] < 2.5 and scores[904][1] > 2.5


@pytest.mark.parametrize("orders", [(1, 2, 4, 6), (8, 3, 7)])
def test_predictions_match_log_odds_of_exact_context_counts(orders):
    def iter_bit_events(texts):
        for text in texts:
            for pos, byte in enumerate(text):
                for order in orders:
                    context = (b"\n" * order + text)[pos : pos + order]
                    yield from (
                        (context, bit, byte >> bit) for bit in reversed(range(8))
                    )

    texts = [
        normalise_text(
            f"{generate_text(n, 150)} {generate_text(n, 20, 'aé東😀')}".encode()
        )
        for n in range(12)
    ] + [b"\n"]
    event_counts = Counter(iter_bit_events(texts[:9]))
    contexts = Contexts(orders)
    ratios = [
        (event_counts[context, bit, prefix] + 0.3)
        / (event_counts[context, bit, prefix ^ 1] + 0.3)
        for context, bit, prefix in iter_bit_events(texts[7:])
    ]
    log_odds, indices, offsets = contexts.predict(
        texts[7:], [contexts.count(texts[:4]), contexts.count(texts[4:9])]
    )
    assert (
        np.abs(
            log_odds[indices[: offsets[-1]]].view(np.int8).ravel() - 12 * np.log(ratios)
        ).max()
        < 0.501
    )


@pytest.mark.parametrize("orders", [(1, 2, 4, 6), (8, 3, 7), (2, 2)])
def test_excludes_holdout_texts_and_their_duplicates_in_one_counting_pass(
    orders, monkeypatch
):
    texts = [
        normalise_text(
            f"{generate_text(n, 150)} {generate_text(n, 20, 'aé東😀')}".encode()
        )
        for n in range(9)
    ] + [b"\n"]
    contexts = Contexts(orders)
    train_texts = texts[:6]
    holdout_texts = texts[6:]
    copy_counts = np.array([1, 300, 0, 2])
    full_counts = contexts.count(
        train_texts
        + [
            text
            for text, num_copies in zip(holdout_texts, copy_counts)
            for _ in range(num_copies)
        ]
    ).compact()
    expected = contexts.predict(holdout_texts, [contexts.count(train_texts)])
    original_count_fn = context_mixing._counted
    calls = []
    monkeypatch.setattr(
        context_mixing,
        "_counted",
        lambda *args: calls.append(args) or original_count_fn(*args),
    )
    monkeypatch.setattr(context_mixing, "_KEYS_AT_ONCE", 7)
    assert all(
        map(
            np.array_equal,
            contexts.predict(holdout_texts, [full_counts], left_out=copy_counts),
            expected,
        )
    )
    assert len(calls) == 1


def test_training_only_pass_skips_scoring_and_yields_same_state(table, monkeypatch):
    predictions = Contexts().predict(
        [normalise_text(generate_text(seed, seed).encode()) for seed in range(30, 90)],
        [table],
    )
    (group,), initial_state = predictions.groups(), MixerState(
        np.full((4, 5, 8), 0.25, np.float32), np.ones(12, np.float32)
    )
    expected = context_mixing._mix(predictions, group, initial_state)[1]
    monkeypatch.setattr(
        np, "log", lambda *_, **__: pytest.fail("Teaching needs no logarithms")
    )
    assert all(
        map(
            np.array_equal,
            context_mixing._mix(predictions, group, initial_state, priced=False)[1],
            expected,
        )
    )


@pytest.mark.parametrize("orders", [(1, 2, 4, 6), (8, 3, 7)])
@pytest.mark.parametrize("words", [0, 40_000])
def test_block_lookup_keys_match_its_distinct_contexts(orders, words):
    # Synthetic bytes that produce the minimum and maximum history values.
    texts = [
        b"\x00" * 9 + b"\xff" * 9 + b"\n",
        normalise_text(generate_text("block", words).encode()),
    ]
    assert np.array_equal(
        Contexts(orders).within(texts),
        np.unique(Contexts(orders).count(texts).keys >> 8),
    )


def test_normalise_text_changes_only_case_and_whitespace():
    # Synthetic byte sequences, most of which are not valid text.
    for run in (
        bytes([byte]) * run_length
        for byte in range(256)
        for run_length in (0, 1, 2, 37)
    ):
        for text in (run, run + b"One" + run + b" \tTWO" + run):
            assert normalise_text(text) == b" ".join(text.lower().split()) + b"\n"


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 50_000])
def test_hash_index_returns_position_of_each_value(size):
    rng = np.random.default_rng(size)
    values = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
    indices = rng.permutation(np.repeat(np.arange(size), 2))
    assert np.array_equal(HashIndex(values).of(values[indices]), indices)


def test_hash_index_rejects_duplicate_values():
    with pytest.raises(ValueError, match="distinct"):
        HashIndex(np.array([3, 3], np.uint64))


@pytest.mark.parametrize(
    "keys, times",
    [([], []), ([0], [0]), ([255, 511], [256, 1]), ([1, 2**64 - 1], [2**40, -3])],
)
def test_counts_serialization_round_trips_for_any_integer_width(keys, times):
    serialized = Counts(np.array(keys, np.uint64), np.array(times, np.int64)).packed()
    assert [
        column.tolist() for column in Counts.unpacked(pa.chunked_array([[serialized]]))
    ] == [keys, times]


def test_unseen_contexts_do_not_collide_with_training_contexts(spark):
    train_df = make_documents_df(
        spark,
        [(n, generate_text(n, 500, "abcdefghijklmnopqrstuvwxyz")) for n in range(200)],
    )
    # After the first digit, none of the contexts in these texts occur in the training data.
    docs_df = make_documents_df(
        spark, [(1, "0"), (2, "0" + "".join(map(str, range(100, 140))))]
    )
    (_, short_score), (_, long_score) = collect_columns(
        ContextMixer.fit(train_df).score(docs_df), "doc_id", "score"
    )
    assert (short_score - long_score) / math.log10(2) == pytest.approx(
        8 * 120, rel=1e-5
    )


def test_sharded_context_join_matches_single_table_scores(spark, monkeypatch):
    monkeypatch.setattr("postpulse.llm.context_counts._TEXT_BYTES_PER_SHARD", 10_000)
    rows = [(n, generate_text(n, 200)) for n in range(50)]
    docs_df = make_documents_df(spark, rows)
    texts = [normalise_text(text.encode()) for _, text in rows]
    full_counts = Contexts().count(texts[:40])
    model = ContextMixer.fit(docs_df.where("doc_id < 40"), common_keys=3_000)
    assert (
        0 < len(model.counts.common.value.keys) <= 3_000 < len(full_counts.keys)
        and model.counts.shards > 1
    )
    actual = [
        score
        for _, score in sorted(collect_columns(model.score(docs_df), "doc_id", "score"))
    ]
    assert actual == pytest.approx(
        -math.log10(2) * code_lengths(texts, Contexts(), [full_counts], model.start),
        rel=1e-6,
    )


def test_counts_stay_compact_and_balanced_across_many_shards():
    counts = Contexts().count(
        [normalise_text(generate_text(seed, 300).encode()) for seed in range(600)]
    )
    shard_sizes = [
        len(counts.take(indices).packed())
        for _, indices in context_counts._partition_by_shard(counts.keys >> 8, 64)
    ]
    assert sum(shard_sizes) < 1.5 * len(counts.packed())
    assert len(shard_sizes) == 64 and max(shard_sizes) < 2 * np.mean(shard_sizes)


@pytest.mark.parametrize("work", ["counting words", "fitting the mixer", "scoring"])
def test_completed_passes_leave_no_large_shuffle_files(spark, work):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 500)) for n in range(100)])
    existing_files = get_shuffle_file_sizes(spark)

    def get_remaining_shuffle_bytes():
        return sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in existing_files
        )

    model = (ContextMixer if work == "fitting the mixer" else WordCounts).fit(docs_df)
    if work == "scoring":
        model.score(docs_df, beside=ContextMixer.fit(docs_df).score)
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while get_remaining_shuffle_bytes() >= 10_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_remaining_shuffle_bytes() < 10_000


@pytest.mark.parametrize("chosen", ["true", "false"])
def test_releasing_shuffles_restores_config_after_error(spark, chosen):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spark.conf.set(config_key, chosen)
    try:
        with pytest.raises(RuntimeError), releasing_shuffles(spark):
            raise RuntimeError
        assert spark.conf.get(config_key) == chosen
    finally:
        spark.conf.unset(config_key)


def test_summing_counts_does_not_hold_all_partial_counts_in_memory():
    keys = np.arange(50_000, dtype=np.uint64)
    partial_counts = (
        Counts(keys + 100 * i, np.ones(len(keys), np.int64)) for i in range(100)
    )
    total, peak_bytes = measure_peak_memory(lambda: Counts.summed(partial_counts))
    expected = np.unique([keys + 100 * i for i in range(100)], return_counts=True)
    assert np.array_equal(total, expected)
    assert peak_bytes < 32 << 20


def test_count_and_predict_use_bounded_memory_per_input_byte():
    texts = [normalise_text(generate_text(seed, 300).encode()) for seed in range(1_200)]
    counts, count_peak_bytes = measure_peak_memory(lambda: Contexts().count(texts))
    predictions, predict_peak_bytes = measure_peak_memory(
        lambda: Contexts().predict(texts, [counts])
    )
    assert max(count_peak_bytes, predict_peak_bytes) < 16 * sum(map(len, texts))
    batches = [texts[start : start + 50] for start in range(0, len(texts), 50)]
    assert np.array_equal(
        counts.times, Counts.summed(map(Contexts().count, batches)).times
    )
    full_log_odds, *batch_log_odds = (
        log_odds[indices[: offsets[-1]]]
        for log_odds, indices, offsets in [
            predictions,
            *(Contexts().predict(batch, [counts]) for batch in batches),
        ]
    )
    assert np.array_equal(full_log_odds, np.concatenate(batch_log_odds))


def test_long_texts_train_same_initial_state_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 2_000)) for n in range(12)]
    )
    state, repartitioned_state = (
        ContextMixer.fit(docs_df.repartition(num_partitions)).start
        for num_partitions in (1, 5)
    )
    assert np.abs(state.weights - 0.25).max() > 0.1
    assert repartitioned_state.weights == pytest.approx(
        state.weights
    ) and repartitioned_state.gains == pytest.approx(state.gains)


def test_mixer_does_not_overfit_to_duplicate_texts(spark):
    text = generate_text("copied", 200)
    initial_state = ContextMixer.fit(
        make_documents_df(spark, [(n, text + " " * (n % 50)) for n in range(1_000)])
    ).start
    assert (initial_state.weights == 0.25).all() and (initial_state.gains == 1).all()


@pytest.mark.parametrize("bit", range(8))
def test_every_bit_position_updates_gains(bit):
    predictions = Predictions(
        np.full((1, 4), 24 << 8 * bit), np.zeros(129, np.int64), np.array([0, 1])
    )
    initial_state = MixerState(
        np.full((4, 5, 8), 0.25, np.float32), np.ones(12, np.float32)
    )
    assert (
        context_mixing._mix(predictions, np.array([0]), initial_state)[1].gains.max()
        > 1
    )


def test_untrained_mixer_scores_eight_bits_per_byte(spark):
    docs_df = make_documents_df(spark, [(1, "Any  text")])
    (metrics,) = collect_columns(
        ContextMixer.fit(docs_df.limit(0)).score(docs_df), "score", "bits_per_byte"
    )
    assert metrics == pytest.approx((9 * math.log10(1 / 256), 8), rel=1e-4)


def test_word_count_scores_match_reference_sql_when_most_words_are_joined(
    spark, nothing_is_small
):
    rows = list(enumerate(text for _, text in make_edge_case_rows()))
    docs_df = make_documents_df(spark, rows)
    actual = collect_columns(
        WordCounts.fit(docs_df.where("doc_id % 2 = 1")).score(docs_df, common_words=30),
        *WORD_METRIC_COLUMNS,
    )
    assert_word_metrics(
        actual, pa.table(list(zip(*rows)), ["doc_id", "text"]), range(1, len(rows), 2)
    )


def test_single_pass_scoring_matches_two_pass_scoring(spark, monkeypatch):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    train_df = make_documents_df(spark, [(n, generate_text(n, 99)) for n in range(9)])
    plans = []
    monkeypatch.setattr(word_counts, "_SLICE_BYTES", 500)
    word_model = WordCounts.fit(train_df)
    mixer = ContextMixer.fit(train_df)
    monkeypatch.setattr(
        word_counts,
        "saved",
        lambda df: plans.append(get_physical_plan(df)) or saved(df),
    )
    two_pass_df = word_model.score(mixer.score(docs_df), common_words=30)
    single_pass_df = word_model.score(docs_df, common_words=30, beside=mixer.score)
    assert ["ArrowEvalPython" in plan for plan in plans] == [True, False]
    assert single_pass_df.dtypes == two_pass_df.dtypes
    assert collect_columns(single_pass_df, *two_pass_df.columns) == [
        pytest.approx(row) for row in collect_columns(two_pass_df, *two_pass_df.columns)
    ]


def test_language_model_scores_job_generalises_to_holdout_set(spark, sample_data):
    actual = records(jobs.language_model_scores(spark, sample_data))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1)
        for row in actual
    )
    metrics = sort_rows(
        tuple(row[name] for name in WORD_METRIC_COLUMNS) for row in actual
    )
    assert_word_metrics(
        metrics,
        read_parquet_table(sample_data, "documents"),
        [row["doc_id"] for row in actual if not row["held_out"]],
    )
    train_median, holdout_median = (
        np.median(
            [row["bits_per_byte"] for row in actual if row["held_out"] == is_holdout]
        )
        for is_holdout in (0, 1)
    )
    assert train_median < holdout_median < 2.6
