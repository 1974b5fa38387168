import re

from orderloom.llm import license_scan
from orderloom.llm.license_scan import signature_rules
from tests.llm.test_contamination import words
from tests.llm.texts import ODD, documents


def brute_force(text):
    """Every rule on every text, with word positions counted from the match's characters."""
    joined = " " + " ".join(words(text)) + " "
    return sorted({(r.label, r.phrase, joined[:m.start()].count(" ") - 1, joined[:m.end()].count(" "))
                   for r in signature_rules() for m in re.finditer(r.pattern, joined)})


def test_detections_equal_rules_run_one_by_one(spark):
    rows = license_scan.scan_licenses(documents(spark)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.n_words == len(words(r.text)), r.doc_id
        assert sorted({(d.label, d.phrase, d.first_word, d.end_word) for d in r.detections}) == brute_force(r.text), r.doc_id
        assert 0 <= r.license_score <= 1


def test_the_most_exact_rule_wins(spark):
    labels = {"GNU General Public License, version 3": {"gpl-3.0"}, "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
              "Licensed under CC BY-NC 4.0": {"cc-by-nc-4.0"}, "the MIT License": {"mit"}, "GPL v2 and LGPL 2.1": {"gpl-2.0", "lgpl-2.1"},
              "mit der Lizenz": set(), "General Public License": {"gpl"}}
    rows = license_scan.scan_licenses(documents(spark, list(labels))).collect()
    assert {r.text: {d.label for d in r.detections if not d.suppressed} for r in rows} == labels


def test_names_without_a_general_word_of_licensing_are_found(spark):
    found = license_scan.hints(r.phrase for r in signature_rules())
    assert all(any(hint in f" {r.phrase} " for hint in found) for r in signature_rules())
    labels = {"Released under MPL 2.0": "mpl-2.0", "Apache 2.0": "apache-2.0", "BSD 3-Clause": "bsd-3-clause", "EPL 2.0": "epl-2.0",
              "CDDL 1.0": "cddl-1.0", "EUPL 1.2": "eupl-1.2"}
    rows = license_scan.scan_licenses(documents(spark, list(labels))).collect()
    assert {r.text: {d.label for d in r.detections if not d.suppressed} for r in rows} == {text: {label} for text, label in labels.items()}


def test_names_without_version_joined_versions_identifiers_and_license_texts(spark):
    labels = {"Mozilla Public License": {"mpl"}, "Eclipse Public License": {"epl"}, "Artistic License": {"artistic"}, "LGPL": {"lgpl"}, "AGPL": {"agpl"},
              "GNU Lesser General Public License": {"lgpl"}, "GPLv3": {"gpl-3.0"}, "LGPLv2.1+": {"lgpl-2.1"}, "the EPL table": set(), "run apache2": set(),
              "licensed under the MPL": {"mpl"}, "SPDX-License-Identifier: MIT": {"mit"}, "SPDX-License-Identifier: Artistic-2.0": {"artistic-2.0"},
              "SPDX-License-Identifier: ISC OR MIT": {"isc", "mit"}, "SPDX-License-Identifier: BSL-1.0\nint x;": {"boost-1.0"},
              "Permission is hereby granted, free of charge, to any person": {"mit"}, "Redistribution and use in source and binary forms": {"bsd"}}
    rows = license_scan.scan_licenses(documents(spark, list(labels))).collect()
    assert {r.text: {d.label for d in r.detections if not d.suppressed} for r in rows} == labels
    for r in rows:
        assert {(d.label, d.phrase, d.first_word, d.end_word) for d in r.detections} == set(brute_force(r.text)), r.text


def test_there_are_hundreds_of_rules_and_no_documents_do_no_harm(spark):
    assert len(signature_rules()) > 300
    assert license_scan.scan_licenses(documents(spark, [])).count() == 0
