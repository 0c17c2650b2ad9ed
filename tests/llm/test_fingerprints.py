import pytest
from pyspark.sql.functions import lit

from postpulse.llm.fingerprints import (
    ShingleSketcher,
    serialize_sketch,
    deserialize_sketch,
    estimate_jaccard,
)
from tests.llm.brute_force import hash_shingles
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_sketch(scale, *texts):
    hashes = sorted({value >> 1 for text in texts for value in hash_shingles(text, 5)})
    return [value for value in hashes if value * scale < 2**63] or hashes[:1]


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1, numPartitions=1).select(*columns).first())


def test_sketch_keeps_lowest_hashes_of_full_text_and_round_trips_as_string(spark):
    sketched_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "fingerprint",
        deserialize_sketch(serialize_sketch(ShingleSketcher().sketch("text"))),
    )
    expected = [
        (doc_id, compute_expected_sketch(8, text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_columns(sketched_df, "doc_id", "fingerprint") == sort_rows(expected)


def test_containment_detects_paragraph_in_book_despite_low_jaccard(spark):
    sketcher = ShingleSketcher()
    paragraph = generate_text("paragraph", 800)
    texts = (
        paragraph,
        f"{paragraph} {generate_text('added', 800)}",
        f"{generate_text('book', 80_000)} {paragraph}",
        "",
    )
    paragraph_sketch, extended_sketch, book_sketch, empty_sketch = (
        sketcher.sketch(lit(text)) for text in texts
    )
    containment_cols = (
        sketcher.containment(sketch, book_sketch)
        for sketch in (paragraph_sketch, extended_sketch, empty_sketch)
    )
    actual = evaluate_columns(
        spark,
        *containment_cols,
        estimate_jaccard(paragraph_sketch, book_sketch),
        estimate_jaccard(empty_sketch, empty_sketch),
    )
    assert actual == (
        1,
        pytest.approx(0.5, abs=0.1),
        None,
        pytest.approx(0.01, abs=0.004),
        1,
    )


def test_merged_sketch_equals_sketch_of_shingle_union(spark):
    pairs = [
        (generate_text(1, 300), generate_text(2, 300)),
        ("short", "brief"),
        (generate_text(1, 300), "short"),
    ]
    fine_sketcher = ShingleSketcher(scale=4)
    coarse_sketcher = ShingleSketcher(scale=32)
    merged = (
        coarse_sketcher.merged(*(fine_sketcher.sketch(lit(text)) for text in pair))
        for pair in pairs
    )
    assert evaluate_columns(spark, *merged) == tuple(
        compute_expected_sketch(32, *pair) for pair in pairs
    )
