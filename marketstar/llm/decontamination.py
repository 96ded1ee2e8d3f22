"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Texts are tokenized in two forms: verbatim (case-folded words without punctuation) and template
(numbers, names and units replaced by typed placeholders, or slots). Sliding windows of both forms
are hashed and joined with the benchmark's windows. Matches with the same offset between item and
document form an alignment, which is valid only if its slot substitutions are consistent: each item
value always maps to the same document value, and distinct names stay distinct.

A size-capped Bloom filter drops nearly all windows before the shuffle. It is only an optimization:
the join determines the matches, so the benchmark can be any size. Items with the same template and
the same pattern of repeated slot values are matched once and counted. Each window's posting list
is split into parts of bounded size, which are joined separately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.batches import (
    split_batches,
    hash_strings,
    build_list_array,
    prefix_sums,
    split_words,
    rolling_hashes,
)
from marketstar.llm.columns import KEY_TYPE, pack_rows_with_key, row_key, sanitize_text
from marketstar.operators.lookup import lookup_join
from marketstar.scratch import materialize

# Spelled-out numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, speed, currency and ratio; also matched with a plural "s".
UNITS = """mm cm m km meter metre kilometer kilometre centimeter centimetre inch inches foot feet
    yard mile mg g kg gram kilogram ounce oz pound lb ton ml l liter litre gallon cup second minute
    hour day week month year mph kph dollar cent euro yen percent degree""".split()
# Words that are often capitalized at the start of a sentence but are not names.
FUNCTION_WORDS = (
    """a after all an and are as at be but by each for from he her his how i if in is
    it of on she so that the then there they this to was we what when where which who why with
    you""".split()
)

POSTINGS_PER_PART = 256
_WORD, _NUMBER, _NAME, _UNIT = range(4)
_BLOOM_FILTER_MAX_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
# Scripts written without spaces. Each character is tokenized as a separate word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WINDOW_FIELDS = (
    "is_template boolean, tokens int, fixed int, position int, length int, window bigint,"
    " slots array<struct<offset: int, is_name: boolean, whole: bigint, head: bigint, tail: bigint>>"
)
# Constraints from aligned item and document slots: per `rule`, `old` must always map to one `new`.
# An item's first and last slots may merge with adjacent text, so only their inner word is checked.
_SUBSTITUTION_RULES_SQL = """flatten(zip_with(item.slots, slots, (own, met) -> filter(array(
    named_struct('rule', 'head', 'old', own.whole, 'new', met.head),
    named_struct('rule', 'tail', 'old', own.whole, 'new', met.tail),
    named_struct('rule', 'whole', 'old', own.whole, 'new', met.whole),
    named_struct('rule', 'name', 'old', met.whole, 'new', own.whole)), said ->
    if(said.rule = 'name', own.is_name,
       (said.rule = 'tail' OR item.position + own.offset > 0)
       AND (said.rule = 'head' OR item.position + own.offset < item.tokens - 1)))))"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that determine whether a benchmark item has leaked.

    Matching windows must cover `enough_words` of the item's tokens or the fraction `enough_share`
    of them, whichever is lower. An item shorter than `window` must match in full, however short.
    A template match must also cover `enough_fixed` fixed (non-slot) words, or all of them if there
    are fewer. Items with fewer than `fewest_fixed` fixed words are only matched verbatim, because
    their template would match any list of values.
    """

    window: int = 8
    enough_words: int = 13
    enough_share: float = 0.8
    enough_fixed: int = 5
    fewest_fixed: int = 3


class _TokenizedTexts(NamedTuple):
    """Flattened tokens for a batch of texts, with each token's symbol, kind and text index.

    `values` has three columns: the hashes of the original value, its first word and its last word.
    """

    is_template: bool
    symbols: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners)

    def fixed_words(self) -> np.ndarray:
        return np.bincount(self.owners, self.kinds == _WORD).astype(np.int32)


# Selects the windows to keep from a tokenized form, as (length, start positions, hashes) tuples.
WindowSelector = Callable[
    [_TokenizedTexts], Iterable[tuple[int, np.ndarray, np.ndarray]]
]


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and `matched_words` for each document row.

    `benchmark` must have `item_id` and `text` columns. `matched_words` is the maximum number of
    words matched in any one leaked item. Null and empty texts on either side never match, and long
    texts are not truncated. Duplicate items count once. Every document row gets a result,
    including duplicates and rows with a null id. Other columns are ignored. An empty benchmark
    marks all documents as clean, and an empty corpus returns an empty result.
    """
    # A template match counts every item in its family, including those also matched verbatim.
    item_count_sql = (
        "greatest(sum(if(is_template, items, 0)), sum(if(is_template, 0, items)))"
    )
    match_stats = (
        _BenchmarkIndex.of(benchmark, config)
        .patterns_in(documents)
        .groupBy("key", "family")
        .agg(
            F.expr(f"{item_count_sql} AS items"), F.max("matched_words").alias("words")
        )
        .groupBy("key")
        .agg(F.sum("items").alias("n_items"), F.max("words").alias("words"))
    )
    doc_keys = documents.select("doc_id", row_key().alias("key"))
    return doc_keys.join(materialize(match_stats), "key", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "bigint(coalesce(words, 0)) AS matched_words",
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `detect_contamination` flags and return the rest unchanged."""
    contaminated_keys = (
        _BenchmarkIndex.of(benchmark, config)
        .patterns_in(documents)
        .select("key")
        .distinct()
    )
    return (
        pack_rows_with_key(documents)
        .join(materialize(contaminated_keys), "key", "left_anti")
        .select("row.*")
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `matched_words` and `verbatim` for each document `key` and leaked `item_id`."""
    index = _BenchmarkIndex.of(benchmark, config)
    return (
        index.patterns_in(documents)
        .join(index.members.selectExpr("pattern", "key.id AS item_id"), "pattern")
        .groupBy("key", "item_id")
        .agg(
            F.max("matched_words").alias("matched_words"),
            F.expr("any(!is_template) AS verbatim"),
        )
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Inverted index of the benchmark: pattern `members`, distinct `windows` and `postings`."""

    matching: MatchConfig
    members: DataFrame
    windows: DataFrame
    postings: DataFrame

    @classmethod
    def of(cls, benchmark: DataFrame, config: MatchConfig) -> _BenchmarkIndex:
        def select_all_windows(form: _TokenizedTexts) -> Iterator[tuple]:
            is_eligible = form.fixed_words() >= (
                config.fewest_fixed if form.is_template else 1
            )
            lengths = (np.minimum(form.sizes(), config.window) * is_eligible)[
                form.owners
            ]
            for length in np.unique(lengths[lengths > 0]):
                hashes = rolling_hashes(form.symbols, length).view(np.int64)
                yield length, np.flatnonzero(lengths[: len(hashes)] == length), hashes

        items = benchmark.select(
            row_key("item_id").alias("key"), sanitize_text().alias("text")
        )
        item_windows = materialize(
            _extract_windows(items.distinct(), select_all_windows, _with_numbered_slots)
        )
        digest = F.xxhash64("position", "window", "slots.whole")
        fingerprints = item_windows.groupBy("key").agg(
            F.bit_xor(F.when(F.col("is_template"), digest)).alias("template"),
            F.bit_xor(digest).alias("exact"),
        )
        members = fingerprints.selectExpr(
            "key",
            "coalesce(template, exact) AS family",
            "stack(2, true, template, false, exact) AS (is_template, pattern)",
        ).where("pattern IS NOT NULL")
        patterns = members.groupBy("pattern", "family", "is_template").agg(
            F.min("key").alias("key"), F.count("*").alias("items")
        )
        pattern_windows = materialize(
            item_windows.join(patterns, ["key", "is_template"]).drop("key")
        )
        num_parts = F.ceil(F.count("*") / POSTINGS_PER_PART).alias("parts")
        windows = materialize(
            pattern_windows.groupBy("window").agg(
                F.first("length").alias("n"), num_parts
            )
        )
        posting_sql = "(pattern, family, items, tokens, fixed, position, slots)"
        postings = (
            lookup_join(pattern_windows, windows.drop("n"), "window", "inner")
            .groupBy(
                "window", F.expr("pmod(xxhash64(pattern, position), parts) AS part")
            )
            .agg(F.expr(f"collect_list({posting_sql}) AS postings"))
        )
        return cls(config, members, windows, materialize(postings))

    def patterns_in(self, documents: DataFrame) -> DataFrame:
        """Return `items` and `matched_words` for each document `key` and leaked `pattern`."""
        pattern_cols = ["pattern", "family", "items", "tokens", "fixed"]
        shift = F.expr("position - item.position AS shift")
        # Hits per document don't grow with the corpus, so one shuffle by key serves all aggregations.
        coverage = (
            self._hits(documents)
            .repartition("key")
            .groupBy(
                "key", "is_template", *(f"item.{name}" for name in pattern_cols), shift
            )
            .agg(
                _collect_array_union(
                    "sequence(item.position, item.position + length - 1)", "covered"
                ),
                _collect_array_union(
                    "transform(slots, slot -> item.position + slot.offset)", "filled"
                ),
                _collect_array_union(_SUBSTITUTION_RULES_SQL, "rules"),
            )
            .where(
                "size(rules) = size(array_distinct(transform(rules, r -> (r.rule, r.old))))"
            )
            .groupBy("key", "is_template", *pattern_cols)
            .agg(
                _collect_array_union("covered", "covered"),
                _collect_array_union("filled", "filled"),
            )
        )
        matched_words = F.size("covered")
        config = self.matching
        min_words = F.least(
            F.lit(config.enough_words), F.col("tokens") * config.enough_share
        )
        min_fixed = F.least(F.lit(config.enough_fixed), "fixed")
        leaks = coverage.where(
            (matched_words >= min_words)
            & (matched_words - F.size("filled") >= min_fixed)
        )
        return leaks.select(
            "key", "is_template", *pattern_cols, matched_words.alias("matched_words")
        )

    def _hits(self, documents: DataFrame) -> DataFrame:
        counts_by_length = dict(self.windows.groupBy("n").count().collect())
        might_contain = _build_bloom_filter(
            self.windows, sum(counts_by_length.values())
        )

        def select_candidate_windows(form: _TokenizedTexts) -> Iterator[tuple]:
            for length in counts_by_length:
                hashes = rolling_hashes(form.symbols, length).view(np.int64)
                yield length, np.flatnonzero(might_contain(hashes)), hashes

        texts = documents.select(row_key().alias("key"), sanitize_text().alias("text"))
        candidates = _extract_windows(texts, select_candidate_windows).drop(
            "tokens", "fixed"
        )
        candidates = lookup_join(
            candidates, self.windows.drop("n"), "window", "inner", costly_rows=True
        )
        candidates = candidates.withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        ).drop("parts")
        hits = lookup_join(
            candidates, self.postings, ["window", "part"], "inner", costly_rows=True
        )
        return hits.withColumn("item", F.explode("postings")).drop("postings")


def _collect_array_union(array_sql: str, name: str) -> Column:
    return F.expr(f"array_distinct(flatten(collect_set({array_sql}))) AS {name}")


def _build_bloom_filter(
    windows: DataFrame, num_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter membership test for `windows`, capped at `_BLOOM_FILTER_MAX_WORDS` longs."""
    num_words = min(1 << (4 * num_windows).bit_length(), _BLOOM_FILTER_MAX_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {n}) & 63))"
        for n in _BLOOM_FILTER_SHIFTS
    )
    slot_masks = windows.groupBy(F.expr(f"window & {num_words - 1} AS slot"))
    slot_masks = slot_masks.agg(F.expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        words = bitset[hashes & (num_words - 1)]
        all_bits_set = np.ones(len(hashes), np.int64)
        for shift in _BLOOM_FILTER_SHIFTS:
            all_bits_set &= words >> ((hashes >> shift) & 63)
        return all_bits_set > 0

    return might_contain


def _extract_windows(
    texts: DataFrame,
    selector: WindowSelector,
    preprocess: Callable[[_TokenizedTexts], _TokenizedTexts] = lambda form: form,
) -> DataFrame:
    """Extract the selected windows from both forms, skipping any that cross a text boundary."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            for form in map(preprocess, _tokenize_forms(chunk["text"])):
                for length, starts, hashes in selector(form):
                    starts = starts[
                        form.owners[starts] == form.owners[starts + length - 1]
                    ]
                    yield _build_window_batch(
                        chunk["key"], form, starts, length, hashes[starts]
                    )

    return texts.mapInArrow(extract_partition, f"key {KEY_TYPE}, {_WINDOW_FIELDS}")


def _build_window_batch(
    keys: pa.Array,
    form: _TokenizedTexts,
    starts: np.ndarray,
    length: int,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    text_indices = form.owners[starts]
    token_counts = form.sizes()
    is_slot = form.kinds[starts[:, None] + np.arange(length)] != _WORD
    window_indices, offsets = np.nonzero(is_slot)
    slot_indices = starts[window_indices] + offsets
    slots = pa.StructArray.from_arrays(
        [
            offsets.astype(np.int32),
            form.kinds[slot_indices] == _NAME,
            *form.values[slot_indices].T.copy(),
        ],
        ["offset", "is_name", "whole", "head", "tail"],
    )
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "is_template": np.full(len(starts), form.is_template),
            "tokens": token_counts[text_indices].astype(np.int32),
            "fixed": form.fixed_words()[text_indices],
            "position": (starts - prefix_sums(token_counts)[text_indices]).astype(
                np.int32
            ),
            "length": np.full(len(starts), length, np.int32),
            "window": hashes,
            "slots": build_list_array(slots, is_slot.sum(axis=1)),
        }
    )


def _with_numbered_slots(form: _TokenizedTexts) -> _TokenizedTexts:
    """Replace each value with the position of its first occurrence in the same text."""
    value_keys = np.column_stack([form.owners, form.kinds, form.values[:, 0]])
    _, first_indices, inverse = np.unique(
        value_keys, axis=0, return_index=True, return_inverse=True
    )
    positions = first_indices[inverse] - prefix_sums(form.sizes())[form.owners]
    return form._replace(values=np.broadcast_to(positions[:, None], form.values.shape))


def _tokenize_forms(texts: pa.Array) -> tuple[_TokenizedTexts, _TokenizedTexts]:
    """Return the verbatim and template forms. In a template, `1,250` or `Mary Ann` is one slot."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]+", " ")
    words = split_words(cleaned)
    if pc.any(
        pc.match_substring_regex(words.distinct, _UNSPACED_SCRIPT_PATTERN)
    ).as_py():
        words = split_words(
            pc.replace_substring_regex(
                cleaned, rf"{_UNSPACED_SCRIPT_PATTERN}\pM*", r" \0 "
            )
        )
    lower_vocab = pc.utf8_lower(words.distinct)

    def is_in(word_list: list[str]) -> np.ndarray:
        return _to_numpy_mask(pc.is_in(lower_vocab, pa.array(word_list)))

    vocab_kinds = np.full(len(lower_vocab), _WORD, np.uint8)
    vocab_kinds[
        _to_numpy_mask(pc.utf8_is_title(words.distinct)) & ~is_in(FUNCTION_WORDS)
    ] = _NAME
    starts_with_digit = _to_numpy_mask(
        pc.utf8_is_digit(pc.utf8_slice_codeunits(lower_vocab, 0, 1))
    )
    vocab_kinds[starts_with_digit | is_in(NUMBER_WORDS)] = _NUMBER
    is_unit = is_in([*UNITS, *(f"{unit}s" for unit in UNITS)])[words.codes]
    hashes = hash_strings(lower_vocab)[words.codes]
    kinds = vocab_kinds[words.codes]
    text_indices = words.owners()

    is_same_text = text_indices[1:] == text_indices[:-1]
    kinds[1:][is_same_text & is_unit[1:] & (kinds[:-1] == _NUMBER)] = _UNIT
    is_token_start = np.ones(len(kinds), bool)
    is_token_start[1:] = ~(
        is_same_text & (kinds[1:] != _WORD) & (kinds[1:] == kinds[:-1])
    )
    starts = np.flatnonzero(is_token_start)
    token_hashes = np.add.reduceat(hashes, starts)
    symbols = np.where(kinds[starts] == _WORD, ~token_hashes, kinds[starts])
    heads = hashes[starts]
    tails = hashes[np.append(starts[1:], len(hashes))[: len(starts)] - 1]
    token_values = np.column_stack([token_hashes, heads, tails]).view(np.int64)
    return (
        _TokenizedTexts(
            False,
            hashes,
            np.broadcast_to(0, (len(hashes), 3)),
            np.zeros_like(kinds),
            text_indices,
        ),
        _TokenizedTexts(
            True, symbols, token_values, kinds[starts], text_indices[starts]
        ),
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
