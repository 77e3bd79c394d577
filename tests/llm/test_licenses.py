"""Tests for license detection. Copyright holders and years in the notices are fictitious."""

import re

import pytest

from orderlake.llm.license_rules import RULES, SENTENCES, UNKNOWN
from orderlake.llm.licenses import with_licenses
from orderlake.llm.queries import license_findings
from tests.comparing import Result
from tests.llm.corpora import make_documents_df, generate_text, read_texts

COPYRIGHT = "Copyright (c) 2020 Made Up Ltd. All rights reserved.\n"
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright\n * notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. No holder's name may be used to endorse or promote products derived from it. "
)
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED. '
NONSTANDARD_CLAUSE = "This software may not be used on Sundays. "
MIT = """Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be
# included in all copies or substantial portions of the Software."""
GPL = """This program is free software: you can redistribute it and/or modify it under
the terms of the GNU {}General Public License as published by the Free Software
Foundation, either version {} of it."""
APACHE_TEXT = """Apache License
Version 2.0, January 2004

"License" shall mean the terms and conditions for use, reproduction, and distribution.
"""
GPL_TITLE = "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n"
GPL_TERMS = """This License covers it. You may combine any covered work with a work licensed
under version 3 of the GNU Affero General Public License.
"""
HPND = """Permission to use, copy, modify, and distribute this software and its
documentation for any purpose and without fee is hereby granted."""
PSF_TEXT = """PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2

Licensee may use it, provided that the words "All Rights Reserved" are retained in it.
"""

CASES = {
    COPYRIGHT * 3 + MIT: (["MIT"], "permissive"),
    COPYRIGHT + "More copyrights may follow.\n" + MIT: (["MIT"], "permissive"),
    COPYRIGHT
    + NONSTANDARD_CLAUSE * 3
    + MIT: (["All-Rights-Reserved", "MIT"], "proprietary"),
    f"{MIT}\n{COPYRIGHT * 2}": (["All-Rights-Reserved", "MIT"], "proprietary"),
    COPYRIGHT + HPND: (["HPND"], "permissive"),
    PSF_TEXT: (["PSF-2.0"], "permissive"),
    PSF_TEXT + COPYRIGHT: (["All-Rights-Reserved", "PSF-2.0"], "proprietary"),
    APACHE_TEXT: (["Apache-2.0"], "permissive"),
    COPYRIGHT + APACHE_TEXT: (["Apache-2.0"], "permissive"),
    APACHE_TEXT
    + "The parser is released under the GPL.": (["Apache-2.0", "GPL"], "copyleft"),
    APACHE_TEXT + COPYRIGHT: (["All-Rights-Reserved", "Apache-2.0"], "proprietary"),
    GPL_TITLE + GPL_TERMS: (["GPL-3.0"], "copyleft"),
    GPL_TITLE + GPL_TERMS + COPYRIGHT + MIT: (["GPL-3.0", "MIT"], "copyleft"),
    "Subject to the terms of the Mozilla Public License,\nv. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    COPYRIGHT
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE
    + WARRANTY_DISCLAIMER: ([], "unknown"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + NONSTANDARD_CLAUSE
    + WARRANTY_DISCLAIMER: ([], "unknown"),
    COPYRIGHT + MIT: (["MIT"], "permissive"),
    COPYRIGHT: (["All-Rights-Reserved"], "proprietary"),
    "Tous droits réservés": (["All-Rights-Reserved"], "proprietary"),
    GPL.format("", 2): (["GPL-2.0"], "copyleft"),
    GPL.format("Lesser ", 2.1): (["LGPL-2.1"], "copyleft"),
    GPL.format("Affero ", 3): (["AGPL-3.0"], "copyleft"),
    "Released under GPLv3.": (["GPL-3.0"], "copyleft"),
    "Released under the GPL.": (["GPL"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "RELEASED   UNDER\nTHE MIT LICENCE": (["MIT"], "permissive"),
    "Licensed under CC BY 4.0. Photos are licensed under CC BY-NC-SA 3.0.": (
        ["CC-BY-4.0", "CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "Available under Creative Commons Attribution-ShareAlike": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "This text is released into the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "The MIT License is a short one.": ([], "unknown"),
    "They studied at MIT under an Apache elder.": ([], "none"),
    "We reserved a reliable car with their permission.": ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}
SUPPLIED_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in with_licenses(make_documents_df(spark, enumerate(CASES))).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_from_ordered_sentences(scanned, text):
    assert (scanned[text].licenses, scanned[text].license_category) == CASES[text]


def test_detects_notice_at_end_of_long_text(spark):
    text = generate_text(0, 100_000) + ". Released under the MIT License."
    assert with_licenses(
        make_documents_df(spark, [(1, text)])
    ).first().license_sentences == ["names_MIT"]


def test_detects_license_with_many_terms(spark):
    docs_df = make_documents_df(spark, [(1, GPL_TITLE + GPL_TERMS * 5000)])
    assert with_licenses(docs_df).first().licenses == ["GPL-3.0"]


def test_detects_license_with_many_copyright_holders(spark):
    docs_df = make_documents_df(spark, [(1, COPYRIGHT * 5000 + MIT)])
    assert with_licenses(docs_df).first().licenses == ["MIT"]


def test_findings_match_supplied_notices_without_shuffle(spark, data_dirs):
    result = Result.of(license_findings(spark, data_dirs["sf0.01"]))
    assert dict(result.pick("doc_id", "licenses")) == {
        doc_id: ",".join(
            sorted(name for notice, name in SUPPLIED_NOTICES.items() if notice in text)
        )
        for doc_id, text in read_texts(data_dirs["sf0.01"]).items()
    }
    assert "Exchange" not in result.plan


def test_rules_reference_only_known_sentences():
    referenced_names = {
        name for rule in RULES for name in re.findall(r"[^ |?*]+", rule.sentences)
    }
    assert referenced_names == {*SENTENCES, UNKNOWN}
