import random
import re

import pytest

from marketstar.llm import queries
from marketstar.llm.license_notices import STANDARD_NOTICES, LicenseNotice
from marketstar.llm.licenses import scan_licenses
from tests.llm.corpus import (
    SCHEMA,
    to_arrow_table,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, rows, table

SHORT_NAMES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    " software and associated documentation files"
)


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def holds(text, notice):
    """Check whether the text contains the notice by trying every offset with a three-word tolerance."""
    words = words_of(text)
    notice_words = words_of(notice.wording)
    phrases = list(map(words_of, notice.key_phrases or [notice.wording]))
    offsets = [
        next(i for i in range(len(notice_words)) if notice_words[i : i + len(p)] == p)
        for p in phrases
    ]

    def occurs_near(phrase, position, tolerance=3):
        starts = range(max(position - tolerance, 0), position + tolerance + 1)
        return any(words[i : i + len(phrase)] == phrase for i in starts)

    return any(
        occurs_near(phrases[0], start + offsets[0], tolerance=0)
        and all(
            occurs_near(phrase, start + offset)
            for phrase, offset in zip(phrases, offsets)
        )
        and sum(occurs_near([word], start + i) for i, word in enumerate(notice_words))
        >= 0.75 * len(notice_words)
        for start in range(-len(notice_words), len(words))
    )


def reference_license_scan(doc_id, text):
    words = words_of(text)
    matches = [
        (start, label)
        for phrase, label in SHORT_NAMES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.encode().split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_short_name_positions_match_reference_scan(
    spark, tmp_path, data_dir, as_if_large
):
    input_rows = rows(queries.read(spark, data_dir), "doc_id", "text") + [
        r[:2] for r in edge_case_rows()
    ]
    input_rows += [
        (1001, "CC_BY-NC cc\nby\tnc; UNDER THE MIT LICENSE"),
        (1002, "cc by ncé, écc by nc, under the MİT license, cc by, nc"),
        (
            1003,
            f"{MIT_GRANT_TEXT} {generate_text(3, 50_000)} Apache License, Version 2.0",
        ),
        (1004, "cc by nc " * 5000),
    ]
    input_df = table(spark, SCHEMA, [(*row, None, None) for row in input_rows])
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_licenses(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("labels", "score"),
        to_arrow_table([reference_license_scan(*row) for row in input_rows]),
    )
    for base_labels, labels, score in rows(result_df, "base_labels", "labels", "score"):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert (0 < score <= 1) if labels else score == 0


def test_matching_tolerates_missing_words_but_requires_key_phrases(spark):
    texts = [
        MIT_GRANT_TEXT.replace("person obtaining", "party receiving"),
        MIT_GRANT_TEXT.replace("free of charge", "for a fee"),
        MIT_GRANT_TEXT.replace(
            "any person obtaining a copy of", "none but who buys one at"
        ),
        " ".join(reversed(MIT_GRANT_TEXT.split())),
        *(f"{generate_text(1, 7)} {notice.wording}" for notice in STANDARD_NOTICES),
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    matches_by_doc = {row.doc_id: row.matches for row in result_df.collect()}
    (fuzzy_match,) = matches_by_doc[0]
    assert (fuzzy_match.start, fuzzy_match.label) == (
        0,
        "mit",
    ) and 0.75 < fuzzy_match.score < 1
    assert matches_by_doc[1] == matches_by_doc[2] == matches_by_doc[3] == []
    for doc_id, notice in enumerate(STANDARD_NOTICES, 4):
        assert {match.label for match in matches_by_doc[doc_id]} == {notice.label}
        assert (7, 1.0) in [
            (match.start, match.score) for match in matches_by_doc[doc_id]
        ]


def test_labels_modified_headers_and_spdx_identifiers(spark):
    gpl = "under the terms of the GNU General Public License as published by the Free Software {}"
    cases = {
        gpl.format("Foundation, Inc.; either version 2 of the License"): "gpl-2",
        gpl.format("Foundation; version 2 of the License"): "gpl-2",
        MIT_GRANT_TEXT.replace("any person", "any natural person"): "mit",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    }
    actual = rows(
        scan_licenses(documents(spark, enumerate(cases))), "doc_id", "matches.label"
    )
    assert [labels for _, labels in actual] == [[label] for label in cases.values()]


def test_scan_of_randomly_edited_notices_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    for _ in range(300):
        words = rng.choice(STANDARD_NOTICES).wording.split()
        for _ in range(rng.randrange(6)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randrange(2)] = rng.choice(
                [[], ["odd"], ["of", "the"]]
            )
        texts.append(" ".join(words))
    result_df = scan_licenses(documents(spark, enumerate(texts)), STANDARD_NOTICES)
    actual = [
        set(notices) for _, notices in rows(result_df, "doc_id", "matches.notice")
    ]
    indexed_notices = list(enumerate(STANDARD_NOTICES))
    assert actual == [
        {n for n, notice in indexed_notices if holds(text, notice)} for text in texts
    ]
    assert 50 < sum(map(bool, actual)) < 250


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [LicenseNotice("x", "some words", ("others",))]
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
