import hashlib
import itertools
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playtally.llm import backtracking, queries, sentence_pieces
from playtally.llm.backtracking import BacktrackingEncoder
from playtally.llm.piece_model import parse_model
from playtally.llm.sentence_pieces import (
    PieceCodec,
    decode_ids,
    encode_texts,
    round_trip_texts,
)
from tests.llm import corpus
from tests.support import to_multiset, get_final_plan, table

# Serialized protobuf fields that override a model file's settings when appended to it.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
SQUEEZE_SPACES = b"\x1a\x02\x20\x01"
UNIGRAM_TYPE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(
    scope="module",
    params=[b"", NO_LEADING_SPACE],
    ids=["leading space", "no leading space"],
)
def pair(request, model_file):
    model_proto = model_file.read_bytes() + request.param
    return PieceCodec(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


def assert_codec_matches_library(pair, texts):
    codec, library = pair
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == list(map(library.decode, ids.to_pylist()))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\tthein.=-*é中😀<s>/"), max_size=6))
def test_codec_matches_sentencepiece_on_arbitrary_text(pair, texts):
    assert_codec_matches_library(pair, texts)


def test_codec_matches_sentencepiece_on_vocabulary_and_random_piece_sequences(pair):
    pieces = pair[0].model.pieces
    rng = random.Random(4)
    assert_codec_matches_library(
        pair, [*pieces, *("".join(rng.choices(pieces, k=6)) for _ in range(5000))]
    )


def test_codec_handles_long_segments_and_tied_space_merges(pair, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED_SEGMENTS", 5)
    runs = [
        unit * count + suffix
        for unit in (" ", "=", "a", "ab")
        for count in (*range(40), 40_000)
        for suffix in ("", "x")
    ]
    assert_codec_matches_library(
        pair, [*runs, corpus.prose(random.Random(1), 20_000).replace(" ", "")]
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 133, 172, 198, 229, 243, 259, 28705])
            | st.integers(0, 300)
        )
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(pair, id_lists):
    codec, library = pair
    expected = [library.decode(ids) if ids else "" for ids in id_lists]
    assert (
        codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


@pytest.mark.parametrize("remembered", [30, 2**20])
@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_bpe_for_any_merge_order(seed, remembered, monkeypatch):
    monkeypatch.setattr(backtracking, "_REMEMBERED_PAIRS", remembered)
    rng = random.Random(seed)
    strings = [
        "".join(letters)
        for length in range(1, 10)
        for letters in itertools.product("ab", repeat=length)
    ]
    pieces = strings[:2] + rng.sample(strings[2:30], 14)
    encoder = BacktrackingEncoder(
        {text: n for n, text in enumerate(pieces)}, [rng.randrange(5) for _ in pieces]
    )
    assert all(
        [pieces[n] for n in encoder.encode(text)] == encoder.merged(text)
        for text in strings
    )


@pytest.mark.parametrize(
    "setting, fault", [(SQUEEZE_SPACES, "drops spaces"), (UNIGRAM_TYPE, "merge type")]
)
def test_rejects_unsupported_model_settings(model_file, setting, fault):
    with pytest.raises(ValueError, match=fault):
        parse_model(model_file.read_bytes() + setting)


@pytest.mark.parametrize("framed", [True, False])
def test_encodes_and_decodes_edge_case_rows(spark, model_file, library, framed):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    docs = docs.selectExpr("*", "1 AS piece_ids", "2 AS decoded", "3 AS encoded")
    result = decode_ids(encode_texts(docs, model_file, framed), model_file)
    assert result.columns == docs.columns
    assert to_multiset(
        result.select("doc_id", "piece_ids", "decoded", "encoded")
    ) == to_multiset(
        (
            doc_id,
            library.encode(text or "", add_bos=framed, add_eos=framed),
            text or "",
            3,
        )
        for doc_id, text, *_ in corpus.make_edge_case_rows()
    )
    corpus.assert_preserves_conflicting_columns(result)


@pytest.mark.parametrize("framed", [True, False])
def test_packs_and_decodes_edge_case_rows_in_one_pass(
    spark, model_file, library, framed
):
    def encode_and_pack(text):
        ids = library.encode(text or "", add_bos=framed, add_eos=framed)
        return struct.pack(f"<{len(ids)}I", *ids)

    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    docs = docs.selectExpr("*", "1 AS piece_ids", "2 AS decoded")
    result = round_trip_texts(docs, model_file, framed)
    expected = to_multiset(
        (doc_id, encode_and_pack(text), text or "")
        for doc_id, text, *_ in corpus.make_edge_case_rows()
    )
    assert result.columns == docs.columns
    for df in (result, decode_ids(result, model_file)):
        assert to_multiset(df.select("doc_id", "piece_ids", "decoded")) == expected
    corpus.assert_preserves_conflicting_columns(result)


def test_round_trip_loses_space_marker_and_invalid_packed_ids_decode_as_unknown(
    spark, model_file
):
    assert corpus.values(
        round_trip_texts(corpus.create_numbered_documents(spark, ["a▁b"]), model_file),
        "decoded",
    ) == {0: "a b"}
    assert round_trip_texts(corpus.documents(spark, []), model_file).collect() == []
    packed_ids = [
        None,
        b"",
        struct.pack("<2I", 264, 2**32 - 1),
        struct.pack("<2I", 264, 264)[:-1],
    ]
    df = table(spark, "doc_id long, piece_ids binary", enumerate(packed_ids))
    assert corpus.values(decode_ids(df, model_file), "decoded") == {
        0: "",
        1: "",
        2: "a ⁇ ",
        3: "a ⁇ ",
    }


def test_decode_handles_invalid_ids_and_empty_input(spark, model_file):
    df = table(
        spark,
        "doc_id long, piece_ids array<long>",
        enumerate([None, [], [None], [264, -1, 2**40]]),
    )
    assert corpus.values(decode_ids(df, model_file), "decoded") == {
        0: "",
        1: "",
        2: " ⁇ ",
        3: "a ⁇  ⁇ ",
    }
    assert (
        decode_ids(
            encode_texts(corpus.documents(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_query_hashes_match_sentencepiece_with_single_encoding_pass(
    spark, test_data, library
):
    def compute_count_and_hashes(text):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    folder = str(test_data / "sf0.01")
    texts = corpus.values(queries.read_table(spark, folder, "documents"), "text")
    result = queries.document_pieces(spark, folder)
    assert to_multiset(result) == to_multiset(
        (doc_id, *compute_count_and_hashes(text)) for doc_id, text in texts.items()
    )
    plan = get_final_plan(result)
    assert (
        plan.count("apply(") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )
