"""Encode batches of text with two tokenizers and group the tokens at their shared boundaries.

Neither tokenizer merges a word with the following space, so a text's groups are the concatenation
of its words' groups. Each task can therefore encode a distinct word once and cache the result.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketstar.llm.batches import build_list_array, prefix_sums
from marketstar.llm.vocabularies import resolve_tokenizer_path

REMEMBERED_WORDS = 400_000

_SPACE = ord(" ")
_UNICODE_SPACES = [chr(c).encode() for c in range(0x80, 0x3001) if chr(c).isspace()]
_MULTIWORD_PATTERN = re.compile(rb"[!-~] ")


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), with each token's bytes."""

    a_json: str
    b_model: bytes
    a_bytes: pa.BinaryArray
    b_bytes: pa.BinaryArray

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerPair:
        """Load both tokenizer files on the driver; their contents are shipped to the executors."""
        a_json = resolve_tokenizer_path(a_path, "byte_bpe_50k.json").read_text(
            encoding="utf-8"
        )
        b_model = resolve_tokenizer_path(b_path, "piece_bpe_32k.model").read_bytes()
        a_bytes = _decode_byte_level_vocab(Tokenizer.from_str(a_json))
        b_bytes = _decode_sentencepiece_vocab(
            SentencePieceProcessor(model_proto=b_model)
        )
        return cls(a_json, b_model, pa.array(a_bytes), pa.array(b_bytes))

    @property
    def keeps_words_apart(self) -> bool:
        tokens = (*self.a_bytes.to_pylist(), *self.b_bytes.to_pylist())
        return not any(map(_MULTIWORD_PATTERN.search, tokens))


class Aligner:
    """Aligns texts within a single task. Links are encoded as `a_id * len(b_bytes) + b_id`."""

    def __init__(self, pair: TokenizerPair, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.pair = pair
        self.by_word = by_word
        self.a = Tokenizer.from_str(pair.a_json)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=pair.b_model)
        self.known = self._encoded(pa.array([], pa.string()))

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Return `n_a`, `n_b`, `groups` and `links` for each text. Texts must not be null.

        A text that does not round-trip gets zero counts and empty groups and links.
        """
        words, text_offsets = _pretokenize(texts.cast(pa.string()), self.by_word)
        dict_encoded = words.dictionary_encode()
        alignments = self._looked_up(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()

        def sum_per_text(values: pa.Array) -> np.ndarray:
            return np.diff(
                prefix_sums(values.to_numpy(zero_copy_only=False)[codes])[text_offsets]
            )

        is_lossless = sum_per_text(alignments["links"].is_null()) == 0
        counts = {
            name: sum_per_text(alignments[name].fill_null(0)) * is_lossless
            for name in ("n_a", "n_b")
        }
        word_counts = np.diff(text_offsets)
        valid_words = alignments.select(["groups", "links"]).take(
            codes[np.repeat(is_lossless, word_counts)]
        )
        link_offsets = valid_words["links"].offsets.take(
            prefix_sums(word_counts * is_lossless)
        )
        return pa.record_batch(
            {
                **counts,
                "groups": pc.binary_join(
                    build_list_array(valid_words["groups"], word_counts * is_lossless),
                    ";",
                ),
                "links": pa.ListArray.from_arrays(
                    link_offsets, valid_words["links"].values
                ),
            }
        )

    def _looked_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return the alignments of distinct words, encoding only the cache misses.

        The cache keeps the first words seen, since most of them are frequent.
        """
        indices = pc.index_in(words, self.known["word"]).fill_null(-1).to_numpy().copy()
        is_new = indices < 0
        indices[is_new] = len(self.known) + np.arange(is_new.sum())
        combined = pa.concat_batches([self.known, self._encoded(words.filter(is_new))])
        self.known = combined.slice(0, REMEMBERED_WORDS)
        return combined.take(indices)

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        """Encode and align each word. The alignment is null if either round trip fails."""
        texts = words.to_pylist()
        id_list_type = pa.list_(pa.int32())
        encodings = self.a.encode_batch_fast(texts, add_special_tokens=False)
        a = pa.array([encoding.ids for encoding in encodings], id_list_type)
        b = pa.array(
            self.b.encode([text[1:] for text in texts], num_threads=1), id_list_type
        )
        is_lossless = _check_round_trip(
            a, self.pair.a_bytes, words
        ) & _check_round_trip(b, self.pair.b_bytes, words)
        aligned = self._grouped(a.filter(is_lossless), b.filter(is_lossless))
        indices = pa.array(np.cumsum(is_lossless) - 1, mask=~is_lossless)
        return aligned.take(indices).append_column("word", words)

    def _grouped(self, a: pa.ListArray, b: pa.ListArray) -> pa.RecordBatch:
        def get_end_offsets(ids: pa.ListArray, vocab: pa.Array) -> np.ndarray:
            return np.cumsum(pc.binary_length(vocab).take(ids.values).to_numpy())

        def format_groups(ids: pa.ListArray, last_indices: np.ndarray) -> pa.Array:
            group_sizes = np.diff(last_indices, prepend=-1)
            return pc.binary_join(
                build_list_array(ids.values.cast(pa.string()), group_sizes), ","
            )

        a_ends = get_end_offsets(a, self.pair.a_bytes)
        b_ends = get_end_offsets(b, self.pair.b_bytes)
        _, a_last_idx, b_last_idx = np.intersect1d(
            a_ends, b_ends, True, return_indices=True
        )
        groups = pc.binary_join_element_wise(
            format_groups(a, a_last_idx), format_groups(b, b_last_idx), "|"
        )
        links = a.values.to_numpy()[a_last_idx].astype(np.int64) * len(
            self.pair.b_bytes
        )
        links += b.values.to_numpy()[b_last_idx]
        groups_per_word = np.diff(np.searchsorted(a_last_idx, a.offsets.to_numpy()))
        return pa.record_batch(
            {
                "n_a": pc.list_value_length(a),
                "n_b": pc.list_value_length(b),
                "groups": pc.binary_join(
                    build_list_array(groups, groups_per_word), ";"
                ),
                "links": build_list_array(links, groups_per_word),
            }
        )


def _pretokenize(
    texts: pa.StringArray, by_word: bool
) -> tuple[pa.StringArray, np.ndarray]:
    """Prepend a space to each text and, if `by_word`, split before each space that follows a word.

    Returns the flat array of words and each text's offsets into it.
    """
    prefixed = pc.binary_join_element_wise("", texts, " ")
    text_starts = prefix_sums(pc.binary_length(prefixed).to_numpy())
    buffer = prefixed.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_starts[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] > _SPACE)
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        for space in _UNICODE_SPACES:
            positions = after_multibyte
            for lookback, byte in enumerate(reversed(space), 1):
                positions = positions[data[positions - lookback] == byte]
            is_boundary[positions] = False
        # SentencePiece adds no prefix space to empty text, so keep a trailing space with its word.
        is_boundary[text_starts[1:] - 1] = False
    is_boundary[text_starts] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
    )
    return words, np.searchsorted(word_offsets, text_starts)


def _check_round_trip(
    ids: pa.ListArray, vocab: pa.Array, words: pa.Array
) -> np.ndarray:
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values)), b""
    )
    return pc.equal(decoded, words.cast(pa.binary())).to_numpy(zero_copy_only=False)


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Decode each token of a byte-level BPE vocabulary to its raw bytes.

    Visible Latin-1 characters map to themselves; the other bytes use code points from U+0100 up.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    to_latin1 = {256 + offset: byte for offset, byte in enumerate(remapped_bytes)}
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [token.translate(to_latin1).encode("latin-1", "replace") for token in tokens]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    def decode_piece(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )

    return [decode_piece(i) for i in range(model.get_piece_size())]
