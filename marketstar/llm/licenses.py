"""Licence notice detection using a positional inverted index of each notice's rarest words.

A single pass reduces each file to the positions of words that appear in some notice. Corpus-wide
document frequencies give each word its IDF. A file's high-IDF words are looked up in the notices'
postings, and each hit yields a candidate start position. The candidate's postings are then
intersected with the file's by relative position, within a tolerance that allows for a few inserted
or deleted words, and its key phrases are verified.

Each notice is indexed by enough of its rarest words that any match must contain at least one, so
the index has no false negatives. Only the notices are broadcast, and all matching uses native Spark
operators.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.columns import literal_table, sanitize_text
from marketstar.llm.license_notices import SHORT_NAMES, STANDARD_NOTICES, LicenseNotice
from marketstar.scratch import materialize

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_POSTING_FIELDS = (
    "notice: int, label: string, needed: int, n_phrases: int, offset: int, word: string,"
    " weight: double, phrase: int, phrase_words: int, band: int, rare: boolean"
)


def scan_licenses(
    files: DataFrame,
    notices: Sequence[LicenseNotice] = (*SHORT_NAMES, *STANDARD_NOTICES),
    min_match_ratio: float = 0.75,
    max_drift: int = 3,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `matches`, with matches sorted by start position.

    A match has a `start` (zero-based word offset), a `notice` index, a `label`, and a `score`: the
    fraction of the notice's total IDF that matched. The first key phrase anchors the start. The
    other key phrases, in full, and `min_match_ratio` of all the notice's words must occur within
    `max_drift` words of their expected positions. ASCII letters are matched case-insensitively, and
    ASCII punctuation acts only as a word delimiter. Overlapping matches are all reported.

    Null or empty texts have no words or matches, and long texts are not truncated. Every input row
    produces one output row, including duplicates and rows with a null id. Other columns are not
    read, and empty input produces empty output.
    """
    scanned = materialize(
        _find_license_words(files, {w for n in notices for w in _tokenize(n.wording)})
    )
    doc_freqs = (
        scanned.select(F.explode(F.array_distinct("found.word"))).groupBy("col").count()
    )
    index = list(
        _build_postings(
            notices,
            dict(doc_freqs.collect()),
            scanned.count(),
            min_match_ratio,
            max_drift,
        )
    )
    postings = literal_table(files.sparkSession, _POSTING_FIELDS, index)

    rare_words = sorted({posting["word"] for posting in index if posting["rare"]})
    candidate_files = scanned.where(
        F.exists("found.word", lambda word: word.isin(rare_words))
    )
    occurrences = candidate_files.select("file", F.inline("found"))
    drift = F.expr("explode(sequence(-band, band))")

    def intersect_postings(
        candidates: DataFrame, notice_postings: DataFrame
    ) -> DataFrame:
        expected = candidates.join(F.broadcast(notice_postings), "notice").withColumn(
            "drift", drift
        )
        expected = expected.withColumn("position", F.expr("start + offset + drift"))
        return expected.join(occurrences, ["file", "position", "word"], "left_semi")

    candidate_keys = ["file", "start", "notice"]
    candidates = (
        occurrences.join(F.broadcast(postings.where("rare")), "word")
        .withColumn("drift", drift)
        .selectExpr("file", "position - offset - drift AS start", "notice")
        .distinct()
    )
    anchor_hits = intersect_postings(candidates, postings.where("phrase = 0"))
    anchored = (
        anchor_hits.groupBy(*candidate_keys, "phrase_words")
        .count()
        .where("count = phrase_words")
    )
    matched_phrases_expr = """array_distinct(filter(words, own -> own.phrase_words = size(
        filter(words, other -> other.phrase = own.phrase AND other.drift = own.drift))).phrase)"""
    score_expr = (
        "round(aggregate(met, 0D, (total, word) -> total + word.weight), 6) AS score"
    )
    match_expr = f"(bigint(greatest(start, 0)) AS start, notice, label, {score_expr})"
    matches = (
        intersect_postings(anchored.select(*candidate_keys), postings)
        .repartition("file")
        .groupBy(*candidate_keys, "label", "needed", "n_phrases")
        .agg(
            F.expr("collect_list((phrase, phrase_words, drift)) AS words"),
            F.expr("sort_array(collect_set((offset, weight))) AS met"),
        )
        .where(f"size(met) >= needed AND size({matched_phrases_expr}) = n_phrases")
        .groupBy("file")
        .agg(F.expr(f"sort_array(collect_list({match_expr})) AS m"))
    )
    return (
        scanned.drop("found")
        .join(matches, "file", "left")
        .selectExpr("doc_id", "n_words", "coalesce(m, array()) AS matches")
    )


def _tokenize(wording: str) -> list[str]:
    return re.findall(_WORD_PATTERN, wording.translate(_ASCII_LOWERCASE_TABLE))


def _find_license_words(files: DataFrame, vocabulary: set[str]) -> DataFrame:
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = files.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words")
    )
    positions = F.transform(
        "words", lambda word, i: F.when(word.isin(sorted(vocabulary)), i)
    )
    occurrences = F.transform(
        F.array_compact(positions),
        lambda i: F.struct(i.alias("position"), F.col("words")[i].alias("word")),
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("file"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        occurrences.alias("found"),
    )


def _build_postings(
    notices: Sequence[LicenseNotice],
    doc_freqs: dict[str, int],
    n_files: int,
    min_match_ratio: float,
    max_drift: int,
) -> Iterator[dict]:
    for notice_id, notice in enumerate(notices):
        words, phrases = _tokenize(notice.wording), _find_key_phrase_offsets(notice)
        idf = [
            1 + math.log((1 + n_files) / (1 + doc_freqs.get(word, 0))) for word in words
        ]
        phrase_by_offset = {
            offset: n for n, offsets in enumerate(phrases) for offset in offsets
        }
        min_words = max(math.ceil(min_match_ratio * len(words)), len(phrase_by_offset))
        rarest_first = sorted(range(len(words)), key=lambda offset: -idf[offset])
        # Prefix filter: a match contains all mandatory words and omits at most len(words) - min_words.
        first_mandatory = min(map(rarest_first.index, phrase_by_offset))
        rare_offsets = rarest_first[: min(first_mandatory, len(words) - min_words) + 1]
        for offset, word in enumerate(words):
            phrase_id = phrase_by_offset.get(offset)
            yield {
                "notice": notice_id,
                "label": notice.label,
                "needed": min_words,
                "n_phrases": len(phrases),
                "offset": offset,
                "word": word,
                "weight": idf[offset] / sum(idf),
                "phrase": phrase_id,
                "phrase_words": None if phrase_id is None else len(phrases[phrase_id]),
                "band": 0 if phrase_id == 0 else max_drift,
                "rare": offset in rare_offsets,
            }


def _find_key_phrase_offsets(notice: LicenseNotice) -> list[range]:
    words = _tokenize(notice.wording)
    phrase_spans = []
    for phrase in map(_tokenize, notice.key_phrases or [notice.wording]):
        spans = (range(i, i + len(phrase)) for i in range(len(words)))
        non_overlapping = (
            s
            for s in spans
            if not any(set(s).intersection(used) for used in phrase_spans)
        )
        span = next(
            (s for s in non_overlapping if words[s.start : s.stop] == phrase), None
        )
        if not span:
            raise ValueError(
                f"A key phrase of {notice.label} has no place in its wording"
            )
        phrase_spans.append(span)
    return phrase_spans
