import math
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketstar.llm import queries
from marketstar.llm.columns import WORD_PATTERN, in_fold
from marketstar.llm.lattice import Lattice, LongLattice, PieceTrie, build_lattices
from marketstar.llm.scoring import score_documents
from tests.llm.corpus import to_arrow_table, documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, rows

WEIGHTS = {
    b" ": 5,
    b" ba": 9,
    b"a": 4,
    b"ba": 7,
    b"ke": 6,
    b"ake": 2,
    b" bake": 3,
    b"\xc3\xa9": 1,
}
PIECES = PieceTrie.of(WEIGHTS)
ALL_WEIGHTS = {b"": 1} | {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
PROBABILITY = {
    piece: weight / sum(ALL_WEIGHTS.values()) for piece, weight in ALL_WEIGHTS.items()
}


def enumerate_segmentations(text: bytes):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in PROBABILITY:
            yield from (
                [text[:end], *rest] for rest in enumerate_segmentations(text[end:])
            )


def probability(pieces) -> float:
    return math.prod(PROBABILITY[piece] for piece in pieces)


def marginal(word: bytes) -> float:
    return sum(map(probability, enumerate_segmentations(b" " + word)))


def tokens(text):
    return [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")] + [
        None
    ]


def build_lattice(words):
    with np.errstate(divide="ignore"):
        return Lattice(words, pd.Index(PIECES.edges), np.log(PIECES.prior))


def encode_sentencepiece_entry(
    piece: str, score: float, is_unknown: bool = False
) -> bytes:
    """Encode a short piece as a SentencePiece model entry in protobuf wire format."""
    piece_bytes = piece.replace(" ", "\N{LOWER ONE EIGHTH BLOCK}").encode()
    fields = bytes([0x0A, len(piece_bytes), *piece_bytes])
    fields += struct.pack("<BfBB", 0x15, score, 0x18, 2 if is_unknown else 1)
    return bytes([0x0A, len(fields), *fields])


def test_unigram_model_scores_are_loaded_as_log_probabilities(tmp_path):
    # Synthetic vocabulary.
    piece_probs = {" ba": 0.4, "ke": 0.3, "é": 0.2, " ": 0.1}
    entries = [
        encode_sentencepiece_entry(piece, math.log(prob))
        for piece, prob in piece_probs.items()
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        b"".join([encode_sentencepiece_entry("<unk>", 0, is_unknown=True), *entries])
    )
    loaded = PieceTrie.load(str(path))
    expected = PieceTrie.of(
        {piece.encode(): prob for piece, prob in piece_probs.items()}
    )
    assert loaded.edges.tolist() == expected.edges.tolist()
    assert loaded.prior == pytest.approx(expected.prior)


def test_forward_backward_sums_over_all_segmentations():
    words = [b"bake", b"b", b"bakebaake", "aéz".encode(), b"\0a"]
    lattice = build_lattice(words)
    counts = np.arange(1, 6)
    assert np.exp(lattice.log_probabilities()) == pytest.approx(
        list(map(marginal, words))
    )
    piece_counts = Counter()
    for word, count in zip(words, counts):
        for pieces in enumerate_segmentations(b" " + word):
            for piece in pieces:
                piece_counts[piece] += count * probability(pieces) / marginal(word)
    lattice_counts = lattice.expected_uses(counts, len(PIECES.prior))
    assert sorted(lattice_counts[lattice_counts > 0]) == pytest.approx(
        sorted(piece_counts.values())
    )


def test_very_long_word_does_not_underflow():
    (score,) = build_lattice([b"z" * 20_000]).log_probabilities()
    assert score == pytest.approx(
        math.log(PROBABILITY[b" "]) + 20_000 * math.log(PROBABILITY[b"z"])
    )


def test_blockwise_lattice_matches_bytewise_lattice_for_long_words(monkeypatch):
    monkeypatch.setattr("marketstar.llm.lattice._BYTES_AT_ONCE", 700)
    words = [
        "bake",
        "bake" * 700,
        generate_text(1, 400).replace(" ", "") + "é" * 99,
        "a",
    ]
    with np.errstate(divide="ignore"):
        lattices = list(
            build_lattices(
                pa.array(words), pd.Index(PIECES.edges), np.log(PIECES.prior)
            )
        )
    assert [type(lattice) for _, lattice in lattices] == [
        Lattice,
        LongLattice,
        LongLattice,
        Lattice,
    ]
    for word_slice, lattice in lattices:
        reference = build_lattice([words[word_slice.start].encode()])
        count_args = (np.array([3]), len(PIECES.prior))
        assert lattice.log_probabilities() == pytest.approx(
            reference.log_probabilities(), rel=1e-12
        )
        assert lattice.expected_uses(*count_args) == pytest.approx(
            reference.expected_uses(*count_args)
        )


def test_single_em_iteration_matches_brute_force(spark):
    input_rows = [(n, generate_text(n, 15)) for n in range(40)]
    piece_counts = Counter()
    training_texts = (text for n, text in input_rows if zlib.crc32(b"%d" % n) % 5 != 1)
    for word in (token for text in training_texts for token in tokens(text)):
        for pieces in enumerate_segmentations(b" " + word) if word else [[b""]]:
            for piece in pieces:
                piece_counts[piece] += (
                    probability(pieces) / marginal(word) if word else 1
                )
    fitted_probs = {
        p: (piece_counts[p] + 1e4 * prior) / (piece_counts.total() + 1e4)
        for p, prior in PROBABILITY.items()
    }

    def score_word(word):
        segmentations = enumerate_segmentations(b" " + word) if word else [[b""]]
        return math.log10(
            sum(math.prod(map(fitted_probs.get, pieces)) for pieces in segmentations)
        )

    scored_df = score_documents(
        documents(spark, input_rows), ~in_fold(1), PIECES
    ).select("doc_id", "score")
    assert_same_rows(
        scored_df,
        to_arrow_table(
            [(n, sum(map(score_word, tokens(text)))) for n, text in input_rows]
        ),
    )


@pytest.mark.parametrize("common_words", [0, 50])
def test_scores_match_brute_force_regardless_of_lexicon_split(
    spark, as_if_large, common_words
):
    input_rows = [
        (n, generate_text(n, 20).title() + " É" + "x" * 70) for n in range(20)
    ] + edge_case_rows()
    training_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id, *_ in input_rows]
    counts = Counter(
        t
        for row, is_training in zip(input_rows, training_mask)
        if is_training
        for t in tokens(row[1])
    )
    total = counts.total()
    log_prob = {None: math.log10(PROBABILITY[b""])}
    expected = []
    for (doc_id, text, *_), is_training in zip(input_rows, training_mask):
        doc_tokens = tokens(text)
        log_prob |= {
            word: math.log10(marginal(word))
            for word in set(doc_tokens) - log_prob.keys()
        }
        baseline = sum(
            math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for t in doc_tokens
        )
        num_in_vocab = sum(t in counts for t in doc_tokens)
        score = sum(log_prob[t] for t in doc_tokens)
        expected.append(
            (
                doc_id,
                not is_training,
                len(doc_tokens),
                num_in_vocab,
                total,
                baseline,
                score,
            )
        )
    training_filter = F.col("doc_id") % 3 > 0
    scored_df = score_documents(
        documents(spark, input_rows), training_filter, PIECES, 0, common_words
    )
    assert_same_rows(scored_df, to_arrow_table(expected))


def test_fitting_improves_held_out_likelihood_and_noise_scores_low(spark, data_dir):
    sample_df = queries.read(spark, data_dir).select("doc_id", "text")
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz    ", k=2000))
    sample_df = sample_df.union(
        documents(spark, [(-1, noise)]).select("doc_id", "text")
    )
    training_filter = ~in_fold(1) & (F.col("doc_id") >= 0)

    def score_per_token(num_refits):
        scored_df = score_documents(
            sample_df, training_filter, PieceTrie.load(), num_refits
        ).where("held_out")
        return rows(
            scored_df.groupBy(F.col("doc_id") < 0).agg(
                F.expr("sum(score) / sum(n_tokens)")
            )
        )

    (_, unfitted_score), _ = score_per_token(0)
    (_, fitted_score), (_, noise_score) = score_per_token(1)
    assert noise_score < unfitted_score < fitted_score - 1 < 0


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        documents(spark, [(1, "bake")]), F.lit(False), PIECES
    )
    score = math.log10(marginal(b"bake") * PROBABILITY[b""])
    assert_same_rows(untrained_df, to_arrow_table([(1, True, 2, 0, 0, 0.0, score)]))
    assert score_documents(documents(spark, []), F.lit(True), PIECES).collect() == []
