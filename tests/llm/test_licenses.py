"""Test license classification on held-out notices, unseen phrasings and the sample dataset."""

import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm import licenses
from eventmart.llm.queries import license_findings
from eventmart.llm.texts import split_words
from tests.builders import collect_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_documents_from_texts,
    prose,
)

HELD_OUT_NOTICES = {
    "The code in this repository is made available under the MIT license, see COPYING.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Photo by a reader, CC BY-SA 3.0, cropped.": "CC-BY-SA",
    "Except where noted, content here is offered under CC BY-NC-ND 4.0.": "CC-BY-NC",
    "The library falls under the GNU Lesser General Public License v2.1.": "LGPL",
    "© 1999 Some Publisher. All Rights Reserved": "proprietary",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions\n * are met:": "BSD",
    "All rights reserved.\nThis falls under the ISC License.": "ISC",
    "You need a fishing license on this lake, and the general public may not swim.": "unknown",
    "Licensed under the Frobnicator Community Terms.": "unknown",
    "Er kam mit dem Zug.": "unknown",
}


@pytest.fixture(scope="module")
def classifier(sample_docs):
    return licenses.fit_license_classifier(sample_docs)


def test_classifier_is_accurate_and_calibrated_on_held_out_paragraphs(classifier):
    texts, labels = zip(
        *licenses.generate_labelled_paragraphs(list(map(prose, range(300))), 7),
        strict=True,
    )
    probabilities = classifier.probabilities(
        split_words(pa.array(texts)).folded(), len(texts)
    )
    is_correct = np.array(licenses.CLASSES)[probabilities.argmax(axis=0)] == labels

    assert is_correct.mean() > 0.97
    assert probabilities.max(axis=0).mean() == pytest.approx(
        is_correct.mean(), abs=0.02
    )
    assert probabilities[0].mean() == pytest.approx(
        labels.count("unknown") / len(labels), abs=0.01
    )


def test_classifies_unseen_phrasings(spark, classifier):
    actual = collect_tuples(
        licenses.scan_licenses(
            create_documents_from_texts(spark, *HELD_OUT_NOTICES), classifier
        ),
        "doc_id",
        "family",
    )
    assert actual == list(enumerate(HELD_OUT_NOTICES.values()))


def test_locates_notices_at_start_and_end_of_long_text(spark, classifier):
    notices = (
        "Released under the MIT License.",
        "Licensed under the Apache\nLicense, Version 2.0.",
    )
    text = f"😀 é.\n{notices[0]}\n{prose(1, 200_000, per_line=40)}\n{notices[1]}"
    (row,) = collect_records(
        licenses.scan_licenses(create_documents_from_texts(spark, text), classifier)
    )
    assert row["families"] == ["MIT", "Apache"]
    assert (
        tuple(text[finding["start"] : finding["end"]] for finding in row["findings"])
        == notices
    )


def test_family_is_unknown_when_no_template_confirms_prediction(spark, classifier):
    scrambled = (
        "License Apache, Version 2.0, Foundation ASF contributor agreements compliance."
    )
    (row,) = collect_records(
        licenses.scan_licenses(
            create_documents_from_texts(spark, scrambled), classifier
        )
    )
    (finding,) = row["findings"]
    assert (finding["family"], finding["is_confirmed"]) == ("Apache", False)
    assert row["family"] == "unknown"


def test_families_match_license_markers_in_sample(spark, sample_dataset, sample_texts):
    family_by_marker = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
    }
    family_by_marker |= {"CC BY-NC": "CC-BY-NC", "rights reserved": "proprietary"}
    rows = collect_tuples(license_findings(spark, sample_dataset), "doc_id", "families")
    assert [(doc_id, set(families)) for doc_id, families in rows] == [
        (
            doc_id,
            {family for marker, family in family_by_marker.items() if marker in text},
        )
        for doc_id, text in sample_texts.items()
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    findings_df = licenses.scan_licenses(
        odd_docs, licenses.fit_license_classifier(odd_docs)
    )
    assert collect_tuples(findings_df) == sort_rows(
        (doc_id, "unknown", [], []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert licenses.scan_licenses(
        no_docs, licenses.fit_license_classifier(no_docs)
    ).isEmpty()
