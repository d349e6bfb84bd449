"""Tests for licence sentence patterns and ordering rules, using synthetic notices."""

from kerbflow.llm.licence_rules import RULES, SENTENCE_PATTERNS, TERMS
from kerbflow.llm.licences import scan_licences
from kerbflow.llm.queries import licence_findings
from tests.llm.support import collect_by_id, run_corpus_sql, random_text, table

NOTICE = "Copyright (c) 2031 Example Ltd.\nAll rights reserved.\n\n"
GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
NAME = " * 3. Its name may not be used to endorse or promote products derived from this software"
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this. "
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in all. "
)
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

CASES = [
    (
        f"{NOTICE}{GRANT}{SOURCE_CLAUSE}{BINARY_CLAUSE}{NAME} without permission.",
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        NOTICE + GRANT + SOURCE_CLAUSE + BINARY_CLAUSE + AS_IS,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (GRANT + BINARY_CLAUSE + SOURCE_CLAUSE, ["Unknown"], "unknown"),
    (MIT + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT + AS_IS, ["MIT-0"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("Distributed under GPLv3", ["GPL-3.0"], "copyleft"),
    (
        "Shared under a Creative Commons Attribution-ShareAlike licence.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Licenced under MIT. Licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    ("This text is in the public domain.", ["Public-Domain"], "public_domain"),
    ("Licensed under the Teapot Licence.", ["Unknown"], "unknown"),
    (NOTICE, ["All-Rights-Reserved"], "proprietary"),
    (
        f"{random_text(1, 100_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        "This is not licensed under the MIT License. We talked about the GPL.",
        [],
        "none",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licences_by_sentence_patterns_and_order(spark):
    docs = table(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    result = collect_by_id(scan_licences(docs), "licences", "terms")
    assert result == {n: case[1:] for n, case in enumerate(CASES)}


def test_reports_matched_sentences_and_licence_start_position(spark):
    docs = table(spark, [(1, f"Hello. Second one! {MIT}{MIT_NOTICE}{AS_IS}")])
    result = scan_licences(docs).first()
    assert result.licence_sentences == ["MitGrant", "MitNotice", "AsIs"]
    assert [tuple(match) for match in result.licence_matches] == [
        ("MIT", "permissive", 2)
    ]


def test_detects_all_notices_in_list_without_full_stops(spark):
    def format_spdx_tags(*licence_ids):
        return "\n".join(
            f"// SPDX-License-Identifier: {licence_id}" for licence_id in licence_ids
        )

    copyright_lines = (
        "Copyright 2030 Sample\nCopyright © 2031 Example, all rights reserved\n" * 3000
    )
    cases = [
        (format_spdx_tags("MIT", "BUSL-1.1"), ["MIT", "Unknown"]),
        (
            format_spdx_tags("GPL-2.0-or-later", "LGPL-2.1-or-later"),
            ["GPL-2.0-or-later", "LGPL-2.1-or-later"],
        ),
        (format_spdx_tags("CC-BY-NC-4.0", "CC-BY-4.0"), ["CC-BY-4.0", "CC-BY-NC-4.0"]),
        (format_spdx_tags(*["MIT"] * 3000, "BUSL-1.1"), ["MIT", "Unknown"]),
        ("License: MIT\n# Licence: GPL-3.0", ["GPL-3.0", "MIT"]),
        (copyright_lines + GRANT + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"]),
    ]
    docs = table(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    assert collect_by_id(scan_licences(docs), "licences") == {
        n: case[1] for n, case in enumerate(cases)
    }


def test_rules_reference_only_known_sentences_and_terms():
    for _, terms, rule in RULES:
        assert terms in TERMS
        assert set(rule.replace("?", "").replace("|", " ").split()) <= set(
            SENTENCE_PATTERNS
        )


def test_detects_notices_in_recorded_corpus(spark, folders):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT",
    }
    result = collect_by_id(licence_findings(spark, folders["medium"]), "licences")
    for doc_id, text in run_corpus_sql(
        folders["medium"], "SELECT doc_id, text FROM documents"
    ):
        assert result[doc_id] == ",".join(
            name for name, notice in notices.items() if notice in text
        )
