import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from postpulse.llm import jobs
from postpulse.llm.merge_grammar import Grammar, build_merge_histories
from postpulse.llm.tokenization import DEFAULT_MODEL, Tokenizer
from postpulse.llm.transducer import Transducer
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_parquet_table,
)

FRAGMENTS = [
    *"aet -=\n\t1é▁\x00東😀\U000f0001",
    "   ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "http://",
    "Привет",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
    min_size=1,
    max_size=30,
)
# Characters that the standard normalization rules fold, expand, remove or compose with adjacent characters.
NORMALIZATION_CHARACTERS = "aeA \t\x00\x01\xa0\u200b\u0301\u0302\u0323\u1100\u1161\u11a8\uff76\uff9e\ufdfa´ﬁ①Ａß▁😀"


def load_model_proto():
    return model_format.ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


@cache
def both(prefix=True, squeeze=False, unigram=False, rule=None):
    """Return a transducer and a reference SentencePiece processor built from the same model variant."""
    model_proto = load_model_proto()
    (
        model_proto.normalizer_spec.add_dummy_prefix,
        model_proto.normalizer_spec.remove_extra_whitespaces,
    ) = (prefix, squeeze)
    if rule:
        normalizer_proto = model_format.ModelProto.FromString(
            SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        )
        model_proto.normalizer_spec.precompiled_charsmap = (
            normalizer_proto.normalizer_spec.precompiled_charsmap
        )
    if unigram:
        model_proto.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(model_proto.pieces):
            piece.score = -4 - piece_id % 97 / 8
    model_bytes = model_proto.SerializeToString()
    return Transducer.compile(model_bytes), SentencePieceProcessor(
        model_proto=model_bytes
    )


@pytest.mark.parametrize(
    "variant", [(), (False,), (True, True), (False, True), (True, False, True)], ids=str
)
@settings(deadline=None, max_examples=40)
@given(TEXTS)
def test_shortest_path_encoding_matches_sentencepiece(variant, texts):
    transducer, reference = both(*variant)
    if transducer.skips_leading_spaces:
        texts = [text.replace("▁", " ") for text in texts]
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert transducer.decode(ids).cast(pa.string()).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(NORMALIZATION_CHARACTERS, max_size=40) | st.text(),
        min_size=1,
        max_size=30,
    )
)
def test_character_map_normalization_matches_sentencepiece(rule, texts):
    transducer, reference = both(squeeze=True, rule=rule)
    assert transducer.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


def test_character_map_composes_combining_marks_within_but_not_across_texts():
    transducer, _ = both(squeeze=True, rule="nmt_nfkc")
    ids = transducer.encode(
        pa.array(["ﬁance\u0301", "e", "\u0301", "", "\x01", "Ａ" * 100_000])
    )
    assert transducer.decode(ids).cast(pa.string()).to_pylist() == [
        "fianc\xe9",
        "e",
        "\u0301",
        "",
        "",
        "A" * 100_000,
    ]


@settings(deadline=None, max_examples=100)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5),
        st.sampled_from([1.0, 2.0, 3.0]),
        min_size=8,
    )
)
def test_merge_history_replay_matches_direct_pair_merge_with_tied_costs(merges):
    pieces = [*merges, ""]
    grammar = Grammar(pieces, merges, build_merge_histories(pieces, merges))
    arcs = np.arange(-len(pieces), len(pieces) ** 2)
    assert (
        grammar.weights(arcs).tolist()
        == grammar.weights(arcs).tolist()
        == [grammar[arc] for arc in arcs.tolist()]
    )


def test_compile_rejects_model_without_byte_fallback():
    model_proto = load_model_proto()
    model_proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="no byte fallback"):
        Transducer.compile(model_proto.SerializeToString())


def test_edge_case_rows_round_trip_without_truncation(spark):
    tokenizer, reference = Tokenizer(spark), both()[1]
    encoded_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "ids", tokenizer.encode("text")
    )
    expected = [
        (text, None if text is None else reference.encode(text), text)
        for _, text in make_edge_case_rows()
    ]
    assert collect_columns(
        encoded_df.withColumn("back", tokenizer.decode("ids")), "text", "ids", "back"
    ) == sort_rows(expected)


def test_round_trip_column_flags_lossy_encoding(spark):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, "a▁b"), (3, ""), (4, None)])
    actual = collect_columns(
        Tokenizer(spark).with_ids(docs_df), "doc_id", "n_tokens", "round_trip", "ids"
    )
    assert [row[:3] for row in actual] == [
        (1, 2, True),
        (2, 2, False),
        (3, 0, True),
        (4, None, None),
    ]


def test_decode_skips_control_tokens_and_null_ids_and_replaces_invalid_bytes(spark):
    reference = both()[1]
    ids = [
        reference.bos_id(),
        *reference.encode("Hi"),
        None,
        reference.piece_to_id("<0xFF>"),
        reference.eos_id(),
    ]
    ids_df = spark.createDataFrame([(ids,)], "ids array<int>").coalesce(1)
    assert collect_sorted_tuples(ids_df.select(Tokenizer(spark).decode("ids"))) == [
        ("Hi�",)
    ]


def test_piece_encodings_job_matches_sentencepiece(spark, sample_data):
    docs = read_parquet_table(sample_data, "documents").to_pydict()
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(docs["doc_id"], both()[1].encode(docs["text"]))
    ]
    assert collect_sorted_tuples(jobs.piece_encodings(spark, sample_data)) == sort_rows(
        expected
    )
