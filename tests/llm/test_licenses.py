import re

import pytest

from regtrail.llm import license_rules, queries
from regtrail.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    get_physical_plan,
)
from tests.support import read_table_rows

BSD_PARAGRAPHS = [
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n   copyright notice.",
    "3. All advertising materials must display the following acknowledgement: thanks.",
    "4. Neither the name of Acme Inc. nor its contributors may be used to endorse or promote\n"
    "   products derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]


def make_license_header(comment_prefix: str, *paragraphs: str) -> str:
    # The copyright holder is fictional.
    lines = "\n".join(
        ["Copyright (c) 2020 Acme\nAll rights reserved.", *paragraphs]
    ).splitlines()
    return "\n".join(f"{comment_prefix} {line}" for line in lines)


CASES = [
    (
        make_license_header(" *", *BSD_PARAGRAPHS),
        ["All-Rights-Reserved", "BSD-4-Clause"],
        "permissive",
    ),
    (
        make_license_header("#", *BSD_PARAGRAPHS[:3], BSD_PARAGRAPHS[4]),
        ["All-Rights-Reserved", "BSD-3-Clause"],
        "permissive",
    ),
    (
        make_license_header("//", *BSD_PARAGRAPHS[:3]),
        ["All-Rights-Reserved", "BSD-2-Clause"],
        "permissive",
    ),
    (
        "\n".join([BSD_PARAGRAPHS[0], BSD_PARAGRAPHS[2], BSD_PARAGRAPHS[1]]),
        [],
        "unknown",
    ),
    ("\n\n".join(MIT), ["MIT"], "permissive"),
    ("\n\n".join(MIT[::2]), ["MIT-0"], "permissive"),
    (f"{MIT[0]} {'Some prose. ' * 9}{MIT[1]}", [], "unknown"),
    (
        "You can redistribute it and/or modify\nit under the terms of the GNU General Public"
        " License as published by\nthe Free Software Foundation; either version 2 of the License,"
        " or\n(at your option) any later version.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "Released under the GNU Lesser General Public Licence v2.1.",
        ["LGPL-2.1"],
        "weak_copyleft",
    ),
    ("Released under\nMIT.", ["MIT"], "permissive"),
    ("released under GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "x = 1\n// SPDX-License-Identifier: Apache-2.0\ny = 2",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Code is released under the MIT License. Text is available under CC BY-NC-SA 4.0.",
        ["CC-BY-NC-SA-4.0", "MIT"],
        "noncommercial",
    ),
    ("This photo is in the public domain.", ["Public-Domain"], "public_domain"),
    ("© 2021 Acme. ALL RIGHTS RESERVED", ["All-Rights-Reserved"], "proprietary"),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("She studied at MIT and wrote about the GPL and a driving licence.", [], "none"),
    ("word " * 200_000 + "\nLicensed under CC0 1.0.", ["CC0-1.0"], "public_domain"),
]


def test_detects_licenses_from_ordered_sentences(spark):
    scanned_df = scan_licenses(documents(spark, [text for text, *_ in CASES]))
    rows = scanned_df.drop("text").orderBy("doc_id").collect()
    assert [(row.licenses, row.license_class) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert rows[4].license_sentences == ["MitPermission", "MitNotice", "NoWarranty"]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))


def detect_licenses_by_text(spark, texts) -> dict[str, tuple[str, str]]:
    rows = scan_licenses(documents(spark, texts)).collect()
    return {row.text: (" ".join(row.licenses), row.license_class) for row in rows}


def test_detects_all_licenses_in_grant(spark):
    expected = {
        "SPDX-License-Identifier: (MIT AND GPL-3.0-only)": ("GPL-3.0 MIT", "copyleft"),
        "SPDX-License-Identifier: GPL-2.0+ OR ISC": (
            "GPL-2.0-or-later ISC",
            "copyleft",
        ),
        "Licensed under either of the Apache License, Version 2.0 <LICENSE-APACHE> or, at your"
        " option, the MIT license.": ("Apache-2.0 MIT", "permissive"),
        "Code is released under the ISC licence, while maps are available under the ODbL.": (
            "ISC ODbL",
            "copyleft",
        ),
        "Modify it under the terms of version 2 of the GNU General Public License.": (
            "GPL-2.0",
            "copyleft",
        ),
        "See https://creativecommons.org/licenses/by-nd/3.0/": (
            "CC-BY-ND-3.0",
            "no_derivatives",
        ),
        "Parts were previously distributed under the GNU GPL.": ("", "unknown"),
        "The plot is subject to artistic whim, and MIT is under repair.": ("", "none"),
        "It is licensed under" + " the" * 50_000: ("", "none"),
    }
    assert detect_licenses_by_text(spark, expected) == expected


def test_license_title_must_precede_terms(spark):
    lgpl_title = "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"
    verbatim_clause = (
        "Everyone is permitted to copy and distribute verbatim copies of this license."
    )
    apache_header = (
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\n"
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"
    )
    expected = {
        f"{lgpl_title}\n\nCopyright (C) 2007 FSF, Inc.\n{verbatim_clause}": (
            "LGPL-3.0",
            "weak_copyleft",
        ),
        f"{verbatim_clause}\n\n{lgpl_title}": ("", "unknown"),
        apache_header: ("Apache-2.0", "permissive"),
    }
    assert detect_licenses_by_text(spark, expected) == expected


def test_keyword_prefilter_keeps_titles_and_terms(spark):
    # These synthetic headers are assembled from sentences in the actual licenses.
    cddl_title = "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE"
    contributor_clause = (
        '1. Definitions.\n\n1.1. "Contributor" means each individual or entity that creates or'
        " contributes to the creation of Modifications."
    )
    verbatim_clause = "Everyone is permitted to copy and distribute verbatim copies."
    wrapped_disclaimer = (
        "Creative Commons is not a law\nfirm and does not provide legal services."
    )
    expected = {
        f"{cddl_title} Version 1.0\n\n{contributor_clause}": (
            "CDDL-1.0",
            "weak_copyleft",
        ),
        f"{cddl_title} (CDDL) Version 1.1\n\n{contributor_clause}": (
            "CDDL-1.1",
            "weak_copyleft",
        ),
        f"GNU GENERAL PUBLIC LICENSE Version 2\n\n{verbatim_clause}": (
            "GPL-2.0",
            "copyleft",
        ),
        f"CC0 1.0 Universal\n\n{wrapped_disclaimer}": ("CC0-1.0", "public_domain"),
        f"GNU GPL v3\n\n{verbatim_clause}": ("GPL-3.0", "copyleft"),
        "MIT\n\nThe campus is under repair.": ("", "none"),
        "A contributor quoted the firm verbatim.": ("", "none"),
    }
    assert detect_licenses_by_text(spark, expected) == expected


def test_every_sentence_pattern_alternative_contains_keyword():
    for pattern in license_rules.SENTENCE_PATTERNS.values():
        # Groups and optional characters may not match, so the keyword must appear outside them.
        while "(" in pattern:
            pattern = re.sub(r"\([^()]*\)", "_", pattern)
        for alternative in re.sub(r".[?*]", "_", pattern).split("|"):
            assert any(
                keyword in alternative for keyword in license_rules.KEYWORDS
            ), alternative


def test_keywords_cannot_be_split_by_line_wrapping():
    assert [keyword for keyword in license_rules.KEYWORDS if " " in keyword] == []


def test_rules_reference_only_known_sentences_and_licenses():
    for rule in license_rules.TEXT_RULES:
        assert set(rule.sentences) <= license_rules.SENTENCE_PATTERNS.keys()
        assert (
            license_rules.build_license_class_map()[rule.license]
            in license_rules.LICENSE_CLASSES
        )


def test_handles_edge_cases_and_empty_input(spark):
    scanned_df = scan_licenses(make_edge_case_documents(spark))
    assert_input_preserved(scanned_df, "license_sentences", "licenses", "license_class")
    assert all(
        row == ([], "none")
        for row in scanned_df.select("licenses", "license_class").collect()
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("words", "name"), [("Apache License", "Apache-2.0"), ("GNU", "GPL-3.0")]
)
def test_document_licenses_query_finds_all_notices(spark, data_dir, words, name):
    rows = queries.document_licenses(spark, data_dir).collect()
    expected = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "documents")
        if words in row["text"]
    }
    assert (
        {row.doc_id for row in rows if name in row.licenses.split(",")}
        == expected
        != set()
    )
