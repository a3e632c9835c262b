import struct
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millrace.execution import create_local_dataframe
from millrace.llm.max_plus import best_exit_states
from millrace.llm.piece_lattice import PieceLattice
from millrace.llm.queries import document_tokens
from millrace.llm.sentence_pieces import decode_tokens, encode_documents, load_lattice
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import sql_to_pandas

FRAGMENTS = [
    "a",
    "aaa",
    " ",
    "     ",
    "the",
    "re",
    "ing",
    "-",
    "====",
    "\n",
    "é",
    "日本",
    "😀",
    "\U000e0041",
    "\x00",
    "7",
]


@pytest.fixture(scope="module")
def lattice():
    return load_lattice()


@pytest.fixture(scope="module")
def processor(lattice):
    return SentencePieceProcessor(model_proto=lattice.model)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialise a unigram model with the given piece scores and no byte fallback."""

    def serialise_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialise_piece("<unk>", 0, 2) + b"".join(
        serialise_piece(text, score, 1) for text, score in scores.items()
    )


def test_max_plus_scan_matches_brute_force():
    rng = np.random.default_rng(3)
    for state_counts in [1, 1], [1, 3, 1], [1, 2, 4, 3, 2, 1], [1, 3, 3, 2, 4, 2, 3, 1]:
        matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]
        path_scores = {
            path[1:]: sum(
                matrix[transition]
                for matrix, transition in zip(matrices, pairwise(path), strict=True)
            )
            for path in product(*map(range, state_counts))
        }
        assert tuple(best_exit_states(matrices)) == max(
            path_scores, key=path_scores.get
        )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=40).map("".join),
    st.integers(16, 30),
)
def test_chunk_boundaries_align_with_sentencepiece_tokens(
    lattice, processor, text, chunk_size
):
    normalised = lattice.normalise(text)
    ends = [
        min(start + chunk_size, len(normalised))
        for start in range(0, len(normalised), chunk_size)
    ]
    transfers = [
        lattice.transfer(normalised, left, right)
        for left, right in pairwise([0, *ends])
    ]
    exit_states = best_exit_states([matrix for matrix, _ in transfers])
    boundaries = [
        end + overhangs[state]
        for end, (_, overhangs), state in zip(ends, transfers, exit_states, strict=True)
    ]
    chunks = [normalised[start:end] for start, end in pairwise([0, *boundaries])]
    assert lattice.encode(chunks).flatten().to_pylist() == processor.encode(text)


def test_encoding_matches_sentencepiece_on_edge_case_rows(spark, processor):
    texts = [
        None,
        "",
        " ",
        "a" * 700,
        " " * 150,
        "<s> literal </s>",
        "".join(FRAGMENTS) * 9,
        random_text(80, 1),
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (7, random_text(80, 2)),
        (None, texts[7]),
        (None, "short"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "token_ids", "id", "window", "chunk_no"
    )
    encoded = encode_documents(docs_df, load_lattice(), chunk_chars=37).collect()
    expected = [
        (doc_id, len(ids := processor.encode(text or "")), ids, True)
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, encoded), key=str) == sorted(expected, key=str)


def test_encodes_large_document_across_chunks(spark, processor):
    text = random_text(120_000, 5) + "x" * 40_000
    [row] = encode_documents(documents(spark, [(1, text)]), load_lattice()).collect()
    assert row.token_ids == processor.encode(text) and row.round_trip


def test_unigram_model_selects_highest_scoring_path(spark):
    model = build_unigram_model(
        {
            "▁": -3.1,
            "a": -2.3,
            "b": -2.9,
            "ab": -3.7,
            "ba": -3.2,
            "aba": -5.13,
            "▁b": -4.47,
        }
    )
    texts = ["ababababbabab baab", "abba ?????????? bababa", "b"]
    encoded_df = encode_documents(
        documents(spark, enumerate(texts)),
        PieceLattice.from_model(model),
        chunk_chars=4,
    )
    reference = SentencePieceProcessor(model_proto=model)
    for doc_id, _, ids, _ in encoded_df.collect():
        expected = reference.encode(texts[doc_id])
        assert sorted(ids) == sorted(expected) and reference.decode(
            ids
        ) == reference.decode(expected)


def test_decoding_handles_null_special_and_invalid_ids(spark, processor):
    word_id = processor.piece_to_id("▁the")
    lone_byte_id = processor.piece_to_id("<0xE2>")
    cases = [
        (None, None),
        ([], ""),
        ([1, word_id, None, word_id, 2], "the the"),
        ([word_id, lone_byte_id], "the�"),
    ]
    cases.append(([word_id, 99_999, -1], processor.decode([word_id, 0, 0])))
    cases_df = create_local_dataframe(spark, cases, "ids array<int>, expected string")
    decoded = cases_df.select(decode_tokens("ids", load_lattice())).collect()
    assert [row[0] for row in decoded] == [text for _, text in cases]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, []), load_lattice()).count() == 0


def test_job_matches_sentencepiece_on_all_documents(spark, medium_dir, processor):
    encoded_pdf = document_tokens(spark, medium_dir).toPandas().sort_values("doc_id")
    texts = sql_to_pandas(
        medium_dir, "SELECT text FROM documents ORDER BY doc_id"
    ).text.tolist()
    assert [list(ids) for ids in encoded_pdf.token_ids] == processor.encode(
        texts
    ) and encoded_pdf.round_trip.all()
