"""Test token files, sequence packing and the BPE transducer against the reference tokenizer libraries."""

import base64
import codecs
import hashlib
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callsieve.llm import bpe, packing, queries
from callsieve.llm.arrays import to_bytes_list, lengths_to_offsets
from callsieve.llm.packing import pack_documents, plan_sequences, plan_steps
from callsieve.llm.token_files import (
    decode_vbyte,
    encode_vbyte,
    read_token_files,
    write_token_files,
)
from callsieve.llm.tokenizer import JsonTokenizer, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words

JSON_FILE = resolve_vocabulary_path(queries.TOKENIZER_FILE)
RANKS_FILE = resolve_vocabulary_path(queries.MULTILINGUAL_RANKS_FILE)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[" ".join(generate_words(seed, 37 * seed)) for seed in range(25)],
    " ".join(generate_words("long", 20_000)),
]

tricky_texts = st.lists(
    st.text(" \n\t\r'sStdel1.,é  \u0085\x1c日🙂", max_size=30), min_size=1, max_size=6
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(JSON_FILE)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = map(bytes.split, Path(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoders():
    return JsonTokenizer(JSON_FILE), bpe.BpeTransducer(RANKS_FILE)


def split_by_offsets(ids, offsets):
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_pretokenization_matches_tiktoken_for_every_code_point(encoders):
    # With this minimal vocabulary, the ids show whether a regex match ends before the apostrophe, digit or period.
    ranks = {bytes([byte]): byte for byte in range(256)}
    for token in [
        b"'s",
        *[bytes([byte, suffix]) for byte in range(256) for suffix in b"1."],
    ]:
        ranks[token] = len(ranks)
    reference_encoding = tiktoken.Encoding(
        "splits", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    presplit_encoding = tiktoken.Encoding(
        "matches", pat_str=r"[^\x00]+", mergeable_ranks=ranks, special_tokens={}
    )
    characters = [
        chr(code_point)
        for code_point in range(1, 0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for suffix in ("'s", "1", "."):
        text = f"{suffix}\n".join(characters)
        assert presplit_encoding.encode_ordinary(
            "\0".join(encoders[1]._split(text))
        ) == reference_encoding.encode_ordinary(text)


def test_letter_newer_than_tiktoken_unicode_version_is_treated_as_non_letter(
    encoders, tiktoken_ids
):
    assert split_by_offsets(*encoders[1].encode(pa.array(["\u0558's"]))) == [
        tiktoken_ids("\u0558's")
    ]


@settings(max_examples=400, deadline=None)
@given(tricky_texts)
def test_text_segmentation_preserves_token_ids(
    encoders, library_ids, tiktoken_ids, texts
):
    for encoder, reference_encode in zip(encoders, (library_ids, tiktoken_ids)):
        assert split_by_offsets(*encoder.encode(pa.array(texts))) == [
            reference_encode(text) for text in texts
        ]


@settings(max_examples=300, deadline=None)
@given(
    st.one_of(
        st.text("aentis", max_size=80),
        st.text("-=.*", max_size=200),
        st.text("のはですか日本", max_size=40),
    )
)
def test_transducer_matches_reference_bpe_on_long_pretokens(
    encoders, tiktoken_ids, text
):
    assert encoders[1].transduce(text.encode()) == tiktoken_ids(text)


def test_transducer_has_bounded_lookahead_and_handles_cache_eviction(
    monkeypatch, tiktoken_ids
):
    monkeypatch.setattr(bpe, "_COMPILED_STATES", 50)
    transducer = bpe.BpeTransducer(RANKS_FILE)
    text = "".join(generate_words(1, 3000))
    assert transducer.transduce(text.encode()) == tiktoken_ids(text)
    assert 0 < max(map(len, transducer._states)) < 40 and len(transducer._states) < 100


@given(
    st.lists(
        st.one_of(st.binary(max_size=4), st.text(max_size=3).map(str.encode)),
        max_size=8,
    ),
    st.integers(1, 5),
)
def test_streaming_decode_matches_one_shot_decode(parts, chunk_size):
    data = b"".join(parts)
    chunks = [
        data[offset : offset + chunk_size] for offset in range(0, len(data), chunk_size)
    ]
    assert "".join(bpe.decode_stream(chunks)) == codecs.decode(data, errors="replace")


def test_partial_character_is_buffered_only_until_complete():
    assert list(bpe.decode_stream([b"a\xf0\x9f", b"\x99", b"\x82b"])) == [
        "a",
        "",
        "🙂b",
        "",
    ]


def test_document_encoding_round_trip(spark, tiktoken_ids):
    encoded_df = bpe.encode_texts(
        documents(spark, TEXTS), RANKS_FILE, decode_again=True
    )
    encoded = collect_by_id(encoded_df)
    decoded = collect_by_id(bpe.decode_ids(encoded_df, RANKS_FILE))
    for doc_id, text in enumerate(TEXTS):
        assert encoded[doc_id].ids == tiktoken_ids(text)
        assert encoded[doc_id].decoded == decoded[doc_id].text == (text or "")


def test_invalid_ids_decode_to_replacement_character(spark, tiktoken_ids):
    (letter_id,) = tiktoken_ids("a")
    df = spark.createDataFrame(
        [(0, None), (1, [letter_id, None, -5, 10**7, letter_id])],
        "doc_id long, ids array<int>",
    )
    assert {
        row.doc_id: row.text for row in bpe.decode_ids(df, RANKS_FILE).collect()
    } == {0: "", 1: "a���a"}


def test_vbyte_layout():
    control, data = encode_vbyte(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([0, 5])
    )
    assert to_bytes_list(control) == [bytes([0b11100100, 0])]
    assert to_bytes_list(data) == [bytes([*range(1, 12), 0, 0, 0])]


@given(
    st.lists(
        st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=9),
        min_size=1,
        max_size=6,
    )
)
def test_vbyte_round_trip(rows):
    counts = np.array([len(row) for row in rows])
    values = [value for row in rows for value in row]
    assert (
        decode_vbyte(
            *encode_vbyte(np.array(values, np.uint32), lengths_to_offsets(counts)),
            counts,
        ).tolist()
        == values
    )


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, many_partitions, library_ids
):
    docs = [(1000 - 7 * i, text) for i, text in enumerate(TEXTS)]
    write_token_files(
        documents(spark, [*docs, docs[4], (None, "no id")]),
        str(tmp_path / "out"),
        JSON_FILE,
    )
    expected = [(None, "no id"), *sorted([*docs, docs[4]], key=lambda pair: pair[0])]
    start = 0
    for row, (doc_id, text) in zip(
        read_token_files(spark, str(tmp_path / "out")).sort("start").collect(),
        expected,
        strict=True,
    ):
        assert (row.doc_id, row.start, unpack_token_ids(row)) == (
            doc_id,
            start,
            [*library_ids(text), 0],
        )
        start += row.n_tokens
    token_counts = Counter(
        token for _, text in expected for token in [*library_ids(text), 0]
    )
    ranked_ids = [
        row.token_id
        for row in spark.read.parquet(str(tmp_path / "out/ranks"))
        .sort("rank")
        .collect()
    ]
    assert ranked_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


@given(
    st.lists(st.integers(1, 200), max_size=60),
    st.sampled_from([(64,), (16, 32, 64), (8, 64)]),
)
def test_plan_covers_every_token_once_with_at_most_one_partial_sequence(lengths, tiers):
    sequences = plan_sequences(lengths, tiers)
    covered = sorted(
        (piece.document, piece.start + offset)
        for pieces in sequences
        for piece in pieces
        for offset in range(piece.length)
    )
    assert covered == [
        (document, offset)
        for document, length in enumerate(lengths)
        for offset in range(length)
    ]
    totals = [sum(piece.length for piece in pieces) for pieces in sequences]
    assert (
        all(0 < total <= 64 for total in totals)
        and sum(total not in tiers for total in totals) <= 1
    )


def test_short_documents_fill_long_sequences_before_their_own_tier():
    sequences = plan_sequences([50, 14, 10, 6], (16, 64))
    assert [[piece.document for piece in pieces] for pieces in sequences] == [
        [0, 1],
        [2, 3],
    ]


def test_steps_group_sequences_by_context_length_and_similar_cost():
    sequences = [
        plan_sequences(lengths, (8,))[0]
        for lengths in ([8], [1] * 8, [7, 1], [2] * 4, [4])
    ]
    assert plan_steps(sequences, [8, 8, 8, 8, 4], step_tokens=16) == [2, 1, 2, 1, 0]


def test_packed_pieces_reconstruct_documents(spark, library_ids):
    pieces = pack_documents(
        documents(spark, TEXTS), JSON_FILE, pool_bytes=80_000
    ).collect()
    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reconstructed[piece.doc_id])
            and piece.doc_tokens == len(library_ids(TEXTS[piece.doc_id])) + 1
        )
        reconstructed[piece.doc_id] += unpack_token_ids(piece)
    assert reconstructed == {
        doc_id: [*library_ids(text), 0] for doc_id, text in enumerate(TEXTS)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    context_lengths = {piece.sequence_id: piece.context for piece in pieces}
    assert (
        sum(
            sequence_lengths[seq_id] != context_lengths[seq_id]
            for seq_id in sequence_lengths
        )
        <= len({seq_id >> 32 for seq_id in sequence_lengths})
        > 1
    )
    assert len({(piece.step_id, piece.context) for piece in pieces}) == len(
        {piece.step_id for piece in pieces}
    )
    assert sorted(
        pack_documents(
            documents(spark, TEXTS, 1), JSON_FILE, pool_bytes=80_000
        ).collect()
    ) == sorted(pieces)


def test_packing_task_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(packing, "_TASK_BYTES", 100_000)
    monkeypatch.setattr(packing, "_TASKS_PER_CORE", 0)
    for n_documents in (1000, 4000):
        df = spark.range(n_documents).selectExpr(
            "id AS doc_id", "0 AS version", "repeat('x', 744) AS text"
        )
        assignments = (
            packing._partition_into_pools(df, pool_bytes=25_000)
            .selectExpr("spark_partition_id() AS task", "pool")
            .collect()
        )
        assert Counter(task for task, _ in set(assignments)) == dict.fromkeys(
            range(n_documents // 100), 4
        )


def test_predefined_queries_match_reference_tokenizers(
    spark, data_root, library_ids, tiktoken_ids
):
    data_dir = str(data_root / "sf0.001")
    file_digests = collect_by_id(queries.token_file_digests(spark, data_dir))
    round_trip = collect_by_id(queries.bpe_round_trip(spark, data_dir))
    pieces = queries.packed_pieces(spark, data_dir).collect()
    start = 0
    texts = {
        doc_id: row.text or ""
        for doc_id, row in sorted(
            collect_by_id(queries.read_documents(spark, data_dir)).items()
        )
    }
    ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    for doc_id, text in texts.items():
        assert tuple(file_digests[doc_id]) == (
            doc_id,
            start,
            len(ids[doc_id]),
            zlib.crc32(ids[doc_id]),
        )
        start += len(ids[doc_id])
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, tiktoken_ids(text))), text)
        ]
        assert tuple(round_trip[doc_id]) == (doc_id, len(tiktoken_ids(text)), *digests)
    assert sum(piece.length for piece in pieces) == start
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_packing_yields_small_batches_and_leaves_no_worker_cache(
    spark, monkeypatch, library_ids
):
    broadcast_values = []

    def fake_broadcast(value):
        broadcast_values.append(value)
        return SimpleNamespace(value=value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", fake_broadcast)
    monkeypatch.setattr(packing, "map_batches", lambda df, func, schema: func)
    texts = [" ".join(generate_words(seed, 4000)) for seed in range(200)]
    input_batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": texts, "pool": [0] * len(texts)}
    )
    batches = list(
        pack_documents(documents(spark, ["a"], 1), JSON_FILE)(iter([input_batch]))
    )
    assert (
        len(batches) > 2 and max(batch["ids"].nbytes for batch in batches) < 1.1 * 2**20
    )
    assert not broadcast_values[0]._known and "_library" not in vars(
        broadcast_values[0]
    )
    actual = defaultdict(bytes)
    pieces_by_batch = (
        zip(batch["doc_id"].to_pylist(), batch["start"], batch["ids"].to_pylist())
        for batch in batches
    )
    for doc_id, _, ids in sorted(
        piece for pieces in pieces_by_batch for piece in pieces
    ):
        actual[doc_id] += ids
    assert actual == {
        doc_id: np.array([*library_ids(text), 0], "<u4").tobytes()
        for doc_id, text in enumerate(texts)
    }
