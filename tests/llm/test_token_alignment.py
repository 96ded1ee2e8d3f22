"""Test token alignment against encoding each full text separately. Edge-case texts are synthetic."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketstar.llm import bitmaps, queries, token_alignment, token_groups
from marketstar.llm.token_alignment import build_link_index
from marketstar.llm.token_groups import Aligner, TokenizerPair
from tests.llm.corpus import to_arrow_table, documents, edge_case_rows
from tests.support import assert_same_rows, get_query_plan, rows

SCORE_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)
TEXT_FRAGMENTS = [*"  \n\t\r\x00\x1c\x7f\x85\xa0᠎ ​　▁é😀中.,'1", "'s", "the", "ing"]
TEXT_FRAGMENTS += [
    "   ",
    "<s>",
    "</s>",
    "<unk>",
    "<|endoftext|>",
    "<0x41>",
    "é",
    "﻿",
    "�",
]
texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def groups_of(pair):
    tokenizer_a = Tokenizer.from_str(pair.a_json)
    tokenizer_b = SentencePieceProcessor(model_proto=pair.b_model)
    tokenizer_a.encode_special_tokens = True
    vocabs = pair.a_bytes.to_pylist(), pair.b_bytes.to_pylist()

    def align_tokens(text: str | None) -> list[tuple[list[int], ...]]:
        if not text:
            return []
        encodings = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        token_sequences = [
            [vocab[i] for i in ids] for ids, vocab in zip(encodings, vocabs)
        ]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_sequences):
            return []
        offsets = (
            accumulate(map(len, tokens), initial=0) for tokens in token_sequences
        )
        boundary_maps = [
            {end: n for n, end in enumerate(boundaries)} for boundaries in offsets
        ]
        return [
            tuple(
                ids[token_index[start] : token_index[end]]
                for ids, token_index in zip(encodings, boundary_maps)
            )
            for start, end in pairwise(
                sorted(boundary_maps[0].keys() & boundary_maps[1].keys())
            )
        ]

    return align_tokens


def serialize_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def extract_links(groups) -> list[tuple[int, int]]:
    return [(a[-1], b[-1]) for a, b in groups]


def brute_force_scores(input_rows, groups_of) -> list[tuple]:
    aligned = [(doc_id, groups_of(text)) for doc_id, text, *_ in input_rows]
    counts = Counter(link for _, groups in aligned for link in extract_links(groups))
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(counts.most_common())
    }
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(extract_links(groups)),
            sum(
                counts[link] == max_count_by_b_id[link[1]]
                for link in extract_links(groups)
            ),
            sum(counts[link] for link in extract_links(groups)),
            serialize_groups(groups),
        )
        for doc_id, groups in aligned
    ]


def test_vocab_bytes_match_decoded_tokens(pair):
    tokenizer_a = Tokenizer.from_str(pair.a_json)
    tokenizer_b = SentencePieceProcessor(model_proto=pair.b_model)
    decoded = tokenizer_a.decode_batch(
        [[i] for i in range(len(pair.a_bytes))], skip_special_tokens=False
    )
    assert [
        entry.decode(errors="replace") for entry in pair.a_bytes.to_pylist()
    ] == decoded
    assert sorted(pair.a_bytes[:256].to_pylist()) == [
        bytes([byte]) for byte in range(256)
    ]
    assert pair.b_bytes.take(
        tokenizer_b.piece_to_id(["▁the", "<0xF0>"])
    ).to_pylist() == [b" the", b"\xf0"]
    assert pair.keeps_words_apart


@pytest.mark.parametrize("by_word", [True, False])
def test_cached_word_lookup_matches_full_text_encoding(
    pair, groups_of, by_word, monkeypatch
):
    monkeypatch.setattr(token_groups, "REMEMBERED_WORDS", 50)
    aligner = Aligner(pair, by_word)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=8))
    def assert_matches_reference(batch):
        aligned = aligner.align(pa.array(["skipped", *batch])[1:])
        assert aligned["groups"].to_pylist() == [
            serialize_groups(groups_of(text)) for text in batch
        ]
        codes = aligned["links"].to_pylist()
        links = [[divmod(code, len(pair.b_bytes)) for code in row] for row in codes]
        assert links == [extract_links(groups_of(text)) for text in batch]

    assert_matches_reference()


def test_bit_planes_encode_counts_and_union_covers_all_documents():
    rng = np.random.default_rng(0)
    bitmap_ids = rng.zipf(1.5, 50_000) % 99
    slots = rng.zipf(1.1, 50_000) % bitmaps.SLOTS_PER_BITMAP

    def decode_plane(plane: bitmaps.Bitmaps) -> list[tuple]:
        stored_ids, positions, words = plane.stored()
        row, slot = bitmaps.find_set_bits(positions, words)
        return list(zip(stored_ids[row], slot))

    planes = bitmaps.build_count_bit_planes(bitmap_ids, slots)
    decoded_counts = Counter()
    for k, plane in enumerate(planes):
        decoded_counts.update(dict.fromkeys(decode_plane(plane), 2**k))
    assert decoded_counts == Counter(zip(bitmap_ids, slots))
    assert decode_plane(bitmaps.union(planes)) == sorted(decoded_counts)


def test_query_matches_brute_force(spark, small_data_dir, groups_of):
    input_rows = rows(queries.read(spark, small_data_dir), "doc_id", "text")
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in brute_force_scores(input_rows, groups_of)
    ]
    result_df = queries.tokenizer_alignment(spark, small_data_dir)
    assert result_df.dtypes == [
        *((n, "bigint") for n in SCORE_COLUMNS[:-1]),
        ("groups_sha256", "string"),
    ]
    assert_same_rows(result_df, to_arrow_table(expected))


@pytest.mark.parametrize("broadcast_pairs", [0, token_alignment.BROADCAST_PAIRS])
def test_scores_edge_case_rows_with_and_without_broadcast(
    spark, pair, groups_of, as_if_large, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    edge_case_texts = [
        "a ▁ b",
        "<s> x <|endoftext|>",
        " ",
        "end ",
        "x" * 30_000,
        "go " * 1_000_000,
    ]
    input_rows = [*edge_case_rows(), *enumerate(edge_case_texts)]
    scores_df = (
        build_link_index(documents(spark, input_rows), pair)
        .scores()
        .select(*SCORE_COLUMNS)
    )
    assert_same_rows(
        scores_df, to_arrow_table(brute_force_scores(input_rows, groups_of))
    )
    assert ("BroadcastHashJoin" in get_query_plan(scores_df)) == bool(broadcast_pairs)


def test_frequent_pair_is_counted_across_blocks(spark, pair, groups_of):
    input_rows = [
        (n, "the the " * (n % 4) + str(n % 7))
        for n in range(2 * bitmaps.SLOTS_PER_BITMAP + 5)
    ]
    index = build_link_index(documents(spark, input_rows).repartition(2), pair)
    counts_per_doc = [Counter(extract_links(groups_of(text))) for _, text in input_rows]
    doc_frequencies = Counter()
    link_counts = Counter()
    for counts in counts_per_doc:
        doc_frequencies.update(counts.keys())
        link_counts.update(counts)
    assert rows(index.pair_counts(), "a_id", "b_id", "documents", "links") == sorted(
        (*link, doc_frequencies[link], link_counts[link]) for link in link_counts
    )
    assert_same_rows(
        index.scores().select(*SCORE_COLUMNS),
        to_arrow_table(brute_force_scores(input_rows, groups_of)),
    )


def test_task_starts_new_block_when_current_block_is_full(
    spark, pair, groups_of, monkeypatch
):
    monkeypatch.setattr(
        token_alignment, "spread_for_parsing", lambda df: df.coalesce(1)
    )
    input_rows = [(n, f"item {n % 50}") for n in range(bitmaps.SLOTS_PER_BITMAP + 3000)]
    index = build_link_index(documents(spark, input_rows), pair)
    assert rows(index.documents.groupBy("block").count()) == [
        (0, bitmaps.SLOTS_PER_BITMAP),
        (1, 3000),
    ]
    assert_same_rows(
        index.scores().select(*SCORE_COLUMNS),
        to_arrow_table(brute_force_scores(input_rows, groups_of)),
    )


def test_scores_documents_with_counts_from_another_corpus(spark, pair):
    counts_df = build_link_index(
        documents(spark, [(1, "the the the")]), pair
    ).pair_counts()
    scores_df = build_link_index(documents(spark, [(2, "the cat the")]), pair).scores(
        counts_df
    )
    assert rows(scores_df, "n_links", "n_best", "count_sum") == [(3, 2, 6)]


def test_empty_input_returns_no_rows_and_empty_text_scores_zero(spark, tmp_path):
    for name, input_rows in {"none": [], "blank": [(1, None), (2, "")]}.items():
        documents(spark, input_rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        result_df = queries.tokenizer_alignment(spark, f"{tmp_path}/{name}")
        assert rows(result_df) == [
            (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in input_rows
        ]


def test_load_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        TokenizerPair.load()
