"""Tests for toxicity scoring. All insults, plain and obfuscated, are synthetic test data."""

import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.execution import create_local_dataframe
from millrace.llm import deobfuscation
from millrace.llm.char_model import BOUNDARY, NUM_CONTEXTS, NUM_SYMBOLS
from millrace.llm.deobfuscation import decode_spans, restore_texts
from millrace.llm.queries import document_toxicity
from millrace.llm.toxicity import (
    LENGTH_SCALE,
    STEM_LENGTHS,
    fit_toxicity,
    score_toxicity,
)
from millrace.llm.words import to_code_points
from millrace.sources.tables import read_table
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import sql_to_pandas

INSULTS = ("idiot", "loser", "worthless", "scum")
OBFUSCATION_CASES = {
    "1d10t!": "idiot!",
    "!DIOT": "idiot",
    "l o s e r.": "loser.",
    "l.o.s.e.r": "loser",
    "loooooserrr": "loser",
    "1 0 5 e r": "loser",
    "w0rth1e$$": "worthless",
    "worthlessssss": "worthless",
    "sc*m": "scum",
    "sc\N{ZERO WIDTH SPACE}um": "scum",
    "worth less": "worthless",
    "id io t,": "idiot,",
}


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(20, n)} {INSULTS[n // 4 % 4] * (n % 4 == 0)} {random_text(20, n + 1000)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (3, None), (None, "")]
    )
    return fit_toxicity(
        with_clashing_columns(docs_df, "toxic"),
        with_clashing_columns(make_labels_df(spark, labels), "text"),
    )


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    plain_texts = [
        "",
        "worthless, idiot... (loser)",
        "2024 1,000 3 + 4 ***",
        random_text(30, 1),
        "日本語 😀",
    ]
    restored = restore_texts(
        pa.array([*OBFUSCATION_CASES, *plain_texts, None]), model.spelling
    )
    assert restored.to_pylist() == [*OBFUSCATION_CASES.values(), *plain_texts, ""]
    assert np.exp(model.spelling.log_probability).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )


@settings(deadline=None, max_examples=150)
@given(st.text("dilos10$.* ", min_size=1, max_size=7))
def test_viterbi_matches_brute_force(model, span):
    def score_path(path):
        context = 0
        total = -sum(cost for *_, cost in path)
        for symbol in [*(symbol for _, symbol, _ in path if symbol >= 0), BOUNDARY]:
            total += (
                model.spelling.log_probability[context, symbol]
                if symbol or context
                else 0
            )
            context = (context * NUM_SYMBOLS + symbol) % NUM_CONTEXTS if symbol else 0
        return total

    kinds, options = deobfuscation._build_lattice(
        to_code_points(span), np.array([0, len(span)])
    )
    paths = list(
        product(
            *(
                candidates[np.isfinite(candidates["cost"])].tolist()
                for candidates in options[kinds]
            )
        )
    )
    best_score = max(map(score_path, paths))
    best_decodings = {
        "".join(chr(code_point) for code_point, *_ in path if code_point >= 0)
        for path in paths
        if score_path(path) > best_score - 1e-3
    }
    assert decode_spans(["before", span, "4fter"], model.spelling)[1] in best_decodings


@pytest.mark.parametrize("repeats", [5, 200])
def test_decoding_preserves_context_regardless_of_span_length(model, repeats):
    spaced = " ".join("w0rthle$$" * repeats)
    delimited = ";".join(["1d10t"] * repeats)
    expected = [" ".join(["worthless"] * repeats), ";".join(["idiot"] * repeats)]
    assert (
        restore_texts(pa.array([spaced, delimited]), model.spelling).to_pylist()
        == expected
    )


def test_scores_match_per_word_reference(spark, model):
    lexicon = model.lexicon
    counts = {
        cue: (lexicon.toxic[i], lexicon.texts[i])
        for i, cue in enumerate(lexicon.cues.to_pylist())
    }

    def cue_strength(word):
        matches = (
            counts[stem]
            for size in STEM_LENGTHS
            if (stem := f"{word} "[:size]) in counts
        )
        return max(
            (
                (n_toxic + 2 - 2 * (n_toxic * (n - n_toxic) / n + 1) ** 0.5) / (n + 4)
                for n_toxic, n in matches
            ),
            default=0,
        )

    def reference_score(words):
        top_strengths = sorted([0, 0, 0, *map(cue_strength, words)], reverse=True)[:3]
        length_feature = -np.log1p(
            len(words) * LENGTH_SCALE / (len(words) + LENGTH_SCALE)
        )
        return 1 / (
            1
            + np.exp(
                -model.intercept - model.weights @ [*top_strengths, length_feature]
            )
        )

    texts = [
        f"{random_text(size, size)} {suffix}"
        for size in (0, 9, 999, 1001, 5000)
        for suffix in ("", "scum", "loser idiot")
    ]
    scored_pdf = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .toPandas()
    )
    assert scored_pdf.score.tolist() == pytest.approx(
        [reference_score(text.split()) for text in texts]
    )


def test_large_lexicon_is_not_truncated(spark):
    texts = [f"{random_text(30_000, 1)} {i}" for i in range(2)] + ["kind", "words"]
    model = fit_toxicity(
        documents(spark, enumerate(texts)),
        make_labels_df(spark, enumerate([1, 1, 0, 0])),
    )
    stems = {
        f"{word} "[:size]
        for word in random_text(30_000, 1).split()
        for size in STEM_LENGTHS
    }
    assert len(stems) > 50_000 and set(model.lexicon.cues.to_pylist()) == stems


def test_held_out_recall_is_robust_to_obfuscated_cue_words(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels").where("doc_id % 3 > 0")
    model = fit_toxicity(read_table(spark, large_dir, "documents"), labels_df)
    is_strong = (model.lexicon.toxic >= 5) & (
        model.lexicon.toxic > 0.8 * model.lexicon.texts
    )
    cues = set(model.lexicon.cues.filter(is_strong).to_pylist())
    obfuscators = {
        "none": lambda word: word,
        "leetspeak": lambda word: word.translate(str.maketrans("aeios", "43105")),
        "spacing": " ".join,
        "dots": ".".join,
        "cut": lambda word: f"{word[: len(word) // 2]} {word[len(word) // 2 :]}",
        "repeats": lambda word: word[:2] + 3 * word[1] + word[2:],
    }

    def obfuscate_cues(text, obfuscator):
        return re.sub(
            r"\w+",
            lambda match: obfuscator(match[0]) if f"{match[0]} " in cues else match[0],
            text.lower(),
        )

    texts = sql_to_pandas(
        large_dir,
        "FROM documents JOIN labels USING (doc_id) WHERE toxic = 1 AND doc_id % 3 = 0",
    ).text
    rows = [
        (kind, obfuscate_cues(text, obfuscator))
        for kind, obfuscator in obfuscators.items()
        for text in texts
    ]
    scored_df = score_toxicity(
        create_local_dataframe(spark, rows, "kind string, text string"), model
    )
    recall_df = scored_df.groupBy("kind").avg("predicted")
    recall_by_kind = dict(recall_df.collect())
    assert (
        recall_by_kind["none"] > 0.85
        and min(recall_by_kind.values()) > 0.9 * recall_by_kind["none"]
    ), recall_by_kind


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    toxic_texts = [
        f"{random_text(30, 2000)} {obfuscated}" for obfuscated in OBFUSCATION_CASES
    ] + [f"{'bafo gudi ' * 200_000} 1d10t"]
    clean_texts = [
        None,
        "",
        random_text(30, 2000),
        random_text(30, 2000),
        "a1" * 20_000,
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in toxic_texts + clean_texts]), "score"
    )
    scored_pdf = score_toxicity(docs_df, model).toPandas()
    assert (
        scored_pdf.predicted.tolist() == [1] * len(toxic_texts) + [0] * len(clean_texts)
        and scored_pdf.score.between(0, 1).all()
    )


def test_score_falls_back_to_prior_when_a_class_is_missing(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "idiot"), (2, None)])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, make_labels_df(spark, []))
        ).count()
        == 0
    )
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, [(1, 0), (2, 0)]))
    )
    assert scored_df.toPandas().score.tolist() == pytest.approx([0.25, 0.25])


def test_job_meets_held_out_precision_and_recall_thresholds(spark, large_dir):
    scored_pdf = document_toxicity(spark, large_dir).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        sql_to_pandas(large_dir, "FROM labels")
    )
    assert len(scored_pdf) == len(
        sql_to_pandas(large_dir, "SELECT doc_id FROM documents")
    )
    assert (
        held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.9
        and held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.75
    )


def test_held_out_labels_do_not_leak_into_training(spark, table_dir):
    held_out_ids = [n for n in range(90) if zlib.crc32(str(n).encode()) % 3 == 1]
    table_dir(
        "documents",
        [
            {"doc_id": n, "text": "idiot" if n in held_out_ids else "kind"}
            for n in range(90)
        ],
    )
    data_dir = table_dir(
        "labels", [{"doc_id": n, "toxic": int(n in held_out_ids)} for n in range(90)]
    )
    scored_pdf = document_toxicity(spark, data_dir).toPandas()
    assert (
        sorted(scored_pdf.doc_id[scored_pdf.held_out]) == held_out_ids
        and scored_pdf.score.nunique() == 1
    )
