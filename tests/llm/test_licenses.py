"""Licence scans on the shared documents and on notices that are made up for the tests."""

from pathlib import Path

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from banktremor.llm.license_templates import LICENSE_TEMPLATES
from banktremor.llm.licenses import fit_license_classifier, scan_licenses
from banktremor.sources.tables import read_table
from tests.comparing import to_sorted_pandas, rows_of
from tests.llm.corpora import make_df, edge_case_rows, random_words

FILLER = " ".join(random_words(1, 40)) + ".\n"
UNSEEN_NOTICES = [
    ("MIT", "This project is distributed under the MIT licence."),
    ("Apache", "# Licensed under the\r\n# APACHE LICENSE,\r\n# Version 2.0"),
    ("CC-BY-SA", "The photo is licensed under CC-BY-SA 4.0"),
    ("LGPL", "Our codec is licensed under the GNU Lesser General Public License."),
    ("proprietary", "(c) 2020 Example Corp. All Rights Reserved."),
    ("GPL", "// SPDX-License-Identifier: GPL-2.0"),
    ("GPL", "/* SPDX-License-Identifier: GPL-2.0-only */"),
    ("GPL", "The firmware is licensed under the GPLv2."),
    ("LGPL", "# SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL", "The fonts are licensed under the Mozilla Public License 1.0."),
    ("CC-BY", "Figures are licensed under CC BY 2.5"),
]
MULTI_LICENSE_NOTICES = {
    "You may use this under the MIT License or the Apache License, at your option.": [
        "Apache",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-2.0": ["GPL", "MIT"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
    "Copyright 2020 Example. All rights reserved.\n"
    + LICENSE_TEMPLATES["BSD"][3]: ["BSD"],
    "Copyright 2020 Example. All Rights Reserved. "
    + LICENSE_TEMPLATES["Apache"][3]: ["Apache"],
}
HARD_NEGATIVES = [
    "Wir fahren mit dem Zug.",
    "He lost his license after the race.",
    "The gnu and the public both like the general area.",
    "Licensed under the Imaginary Source License, version 9.",
    "SPDX-License-Identifier: EPL-2.0",
]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_license_classifier(read_table(spark, corpus, "documents"))


def _scan_texts(spark, model, texts):
    return to_sorted_pandas(
        scan_licenses(make_df(spark, enumerate(texts)), model), "doc_id"
    )


def test_detects_all_declared_licenses_without_false_positives(
    spark, corpus, documents, model, capsys
):
    family_by_marker = {
        "BY-NC": "CC-BY-NC",
        "GNU Gen": "GPL",
        "Apache": "Apache",
        "MIT Lic": "MIT",
        "All rights": "proprietary",
    }
    expected = [
        sorted(family for marker, family in family_by_marker.items() if marker in text)
        for text in documents.text
    ]
    expected = [
        [family for family in families if family != "proprietary"] or families
        for families in expected
    ]
    scanned_df = scan_licenses(read_table(spark, corpus, "documents"), model)
    result = to_sorted_pandas(scanned_df, "doc_id")
    assert list(map(list, result.licenses)) == expected and any(expected)
    assert (
        min(
            finding["probability"]
            for findings in result.findings
            for finding in findings
        )
        > 0.7
    )
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_classifies_templates_and_unseen_notices(spark, model):
    notices = [
        (family, text) for family, texts in LICENSE_TEMPLATES.items() for text in texts
    ] + UNSEEN_NOTICES
    result = _scan_texts(
        spark, model, [FILLER + text + "\n\n" + FILLER for _, text in notices]
    )
    assert [
        (license, text) for license, (_, text) in zip(result.license, notices)
    ] == notices
    assert {
        finding["paragraph"] for findings in result.findings for finding in findings
    } == {1}


def test_reports_dual_licenses_and_prefers_license_over_all_rights_reserved(
    spark, model
):
    assert list(
        map(list, _scan_texts(spark, model, MULTI_LICENSE_NOTICES).licenses)
    ) == list(MULTI_LICENSE_NOTICES.values())


def test_full_license_texts_match_only_their_own_family(spark, model):
    names = [
        "Apache-2.0",
        "BSD",
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-2",
        "GPL-3",
        "LGPL-2",
        "LGPL-3",
        "MPL-1.1",
        "MPL-2.0",
    ]
    files = [Path("/usr/share/common-licenses") / name for name in names]
    if not all(map(Path.exists, files)):
        pytest.skip("This system has no copies of the common licences")
    result = _scan_texts(spark, model, [file.read_text() for file in files])
    assert list(map(list, result.licenses)) == [
        [name.split("-")[0].replace("CC0", "public-domain")] for name in names
    ]


def test_probabilities_match_reference_logistic_regression(spark, model):
    texts = [text for _, text in UNSEEN_NOTICES]
    weights = {
        ngram % 2**64: row for ngram, row in zip(model.ngrams, np.array(model.weights))
    }
    for text, findings in zip(texts, _scan_texts(spark, model, texts).findings):
        words = [
            word.encode()
            for word in regex.findall(
                r"(?:(?!v\d)\p{L})+", text.lower().replace("cence", "cense")
            )
        ]
        unigram_hashes = [xxh64_intdigest(word, 42) for word in words]
        ngrams = {*unigram_hashes, *map(xxh64_intdigest, words[1:], unigram_hashes)}
        exp_logits = np.exp(
            model.intercepts + sum(weights[ngram] for ngram in ngrams & weights.keys())
        )
        expected = [
            exp_logits[model.classes.index(finding["family"])] / exp_logits.sum()
            for finding in findings
        ]
        assert [finding["probability"] for finding in findings] == pytest.approx(
            expected
        )


def test_hard_negatives_match_no_known_license(spark, model):
    assert set(_scan_texts(spark, model, HARD_NEGATIVES).license) <= {None, "unknown"}


def test_handles_edge_case_rows_and_notices_at_end_of_document(spark, model):
    long_text = (
        FILLER * 3_000
        + "Released under the MIT License.\n"
        + LICENSE_TEMPLATES["proprietary"][2]
    )
    docs = make_df(spark, [(1, long_text), *edge_case_rows()]).withColumns(
        {"license": F.lit(3), "findings": F.lit("taken")}
    )
    detected_licenses = [
        licenses
        for _, licenses in rows_of(scan_licenses(docs, model), "doc_id", "licenses")
    ]
    assert sorted(detected_licenses) == [[]] * len(edge_case_rows()) + [
        ["MIT", "proprietary"]
    ]


def test_trains_on_templates_when_table_is_empty(spark):
    model = fit_license_classifier(make_df(spark, []))
    assert scan_licenses(make_df(spark, []), model).collect() == []
    result = _scan_texts(
        spark, model, ["Released under the MIT License.", FILLER, None]
    )
    assert list(result.license) == ["MIT", None, None]
