"""Tests for licence detection on common notice and full-text formats. Copyright holders are fictional."""

import textwrap

import pytest

from motorbook.llm import queries
from motorbook.llm.licenses import scan_licenses
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents, prose

MIT = """Copyright (c) 2020 Example Ltd.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""

BSD = """Copyright 1999 Example Ltd. All rights reserved. Redistribution and use in source and binary forms, with or
without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code
must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer. {}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED."""
NO_ENDORSEMENT = """3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""


def as_comment(text, prefix):
    return "\n".join(f"{prefix} {line}" for line in textwrap.wrap(text, 50))


CASES = [
    (MIT, ["MIT"], "permissive"),
    (as_comment(MIT, "//"), ["MIT"], "permissive"),
    (BSD.format(""), ["BSD-2-Clause"], "permissive"),
    (as_comment(BSD.format(NO_ENDORSEMENT), " *"), ["BSD-3-Clause"], "permissive"),
    (
        BSD.format("3. This software may not be sold."),
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("\n\n".join(reversed(MIT.split("\n\n"))), [], "unknown"),
    (as_comment(GNU.format("", "2"), "#"), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "weak_copyleft"),
    ("Distributed under the AGPLv3", ["AGPL-3.0-only"], "copyleft"),
    (
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"], "permissive"),
    (
        "Licenced under a Creative Commons Attribution-ShareAlike 3.0 Licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "License: MIT\n\nPictures are licensed under CC BY-NC-ND.",
        ["MIT", "CC-BY-NC-ND"],
        "non_commercial",
    ),
    (
        "Licensed under the ISC License. Licensed under the MIT License.",
        ["ISC", "MIT"],
        "permissive",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("It isn't released under the GPL.", [], "unknown"),
    ("Licensed under mitigating circumstances.", [], "unknown"),
    ("She studied at MIT and flew an Apache 2 times.", [], "none"),
]


@pytest.fixture(scope="module")
def findings(spark):
    texts = [f"{prose(1)}.\n{text}\n{prose(2)}" for text, _, _ in CASES]
    return collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses", "terms"
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_notice_embedded_in_text(findings, number):
    assert findings[number] == (number, *CASES[number][1:])


def test_detects_all_sample_corpus_notices_without_false_positives(
    spark, corpus, corpus_texts
):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    actual = dict(
        collect_sorted_rows(
            queries.license_findings(spark, corpus), "doc_id", "license"
        )
    )
    expected = {
        key: name
        for key, text in corpus_texts.items()
        for notice, name in notices.items()
        if notice in text
    }
    assert expected and expected.items() <= actual.items()
    assert all(
        "under" in corpus_texts[key]
        for key in actual.keys() - expected.keys()
        if actual[key]
    )
