"""Test licence notice detection. All copyright holders and works named here are fictional."""

from random import Random

import pytest

from farelake.llm.licences import scan_licences
from tests.comparison import get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

PREAMBLE = "Copyright (c) 2011 Jane Roe, Inc.\nAll rights reserved.\n"
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above
 * copyright notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT = """ * 3. Neither the name of Roe nor those of its contributors may be used to endorse
 * or promote products derived from this software without specific prior written permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
GNU = """This program is free software; you can redistribute it and/or modify it under the terms
of the GNU {} Public License as published by the Free Software Foundation; {}."""
BSD_ADVERTISING = (
    " * All advertising materials mentioning features or use of this software.\n"
)

# Long licences, reduced to their identifying phrases with filler clauses in between.
FILLER_CLAUSES = (
    "Works are distributed under this License. You may offer a warranty for a fee.\n"
    * 150
)
GNU_TEXT = """   GNU {} PUBLIC LICENSE
   Version 3, 29 June 2007

Copyright (C) 2007 Roe, Inc. Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed.
"""
GPL_TEXT = (
    GNU_TEXT.format("GENERAL")
    + FILLER_CLAUSES
    + GNU.format("General", "version 3 or any later")
)
APACHE_GRANTS = """License shall mean terms and conditions for use, reproduction, and distribution.
The Work is what is made available under the License.
Each Contributor hereby grants to You a perpetual, worldwide copyright license.
Grant of Patent License. Each Contributor hereby grants to You a perpetual patent license.
"""
APACHE_END = (
    "Claims by reason of your accepting any such warranty or additional liability.\n"
)

EXPECTED_LICENCES_BY_NOTICE = {
    GPL_TEXT: ("GPL-3.0-only", "copyleft"),
    GNU_TEXT.format("LESSER GENERAL")
    + MIT
    + GPL_TEXT: (
        "LGPL-3.0-only MIT GPL-3.0-only",
        "copyleft",
    ),
    APACHE_GRANTS + FILLER_CLAUSES * 20 + APACHE_END: ("Apache-2.0", "permissive"),
    APACHE_END + FILLER_CLAUSES + APACHE_GRANTS: ("LicenseRef-Unknown", "unknown"),
    APACHE_GRANTS
    + APACHE_END
    + "The logo: all rights reserved.": (
        "Apache-2.0 LicenseRef-All-Rights-Reserved",
        "proprietary",
    ),
    "This Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If not, ask.": (
        "MPL-2.0",
        "copyleft",
    ),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ADVERTISING
    + BSD_NO_ENDORSEMENT: (
        "BSD-4-Clause",
        "permissive",
    ),
    PREAMBLE
    + BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NO_ENDORSEMENT: ("BSD-3-Clause", "permissive"),
    PREAMBLE + BSD_GRANT + BSD_SOURCE + BSD_BINARY: ("BSD-2-Clause", "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ("LicenseRef-Unknown", "unknown"),
    PREAMBLE + MIT: ("MIT", "permissive"),
    GNU.format("General", "version 2 of the License"): ("GPL-2.0-only", "copyleft"),
    GNU.format(
        "Lesser General", "either version 2.1 of the License, or any later version"
    ): (
        "LGPL-2.1-or-later",
        "copyleft",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "Distributed under AGPLv3.": ("AGPL-3.0-only", "copyleft"),
    'Licensed under the Apache License, Version 2.0 (the "License");': (
        "Apache-2.0",
        "permissive",
    ),
    "junk | words |\nRELEASED  under the\tMIT licence.\nmore": ("MIT", "permissive"),
    "// SPDX-License-Identifier: MPL-2.0\nint x;": ("MPL-2.0", "copyleft"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0.": (
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    "This work is dedicated to the public domain.": (
        "LicenseRef-Public-Domain",
        "public_domain",
    ),
    "© 2020 Roe. Tous droits réservés.": (
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
    ),
    "Licensed under the Roe Friendly License.": ("LicenseRef-Unknown", "unknown"),
    "Released under the MIT License. Images are licensed under CC BY-ND 2.0.": (
        "MIT CC-BY-ND-2.0",
        "restricted",
    ),
    "This file is not licensed under the MIT License.": ("", "none"),
    "We compare the MIT license with others, and a driving licence too.": ("", "none"),
    "The novel was published under a false name, with permission.": ("", "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    long_text = f"{generate_text(Random(1), 200_000)}.\nReleased under the MIT License."
    texts = [
        *EXPECTED_LICENCES_BY_NOTICE,
        *EDGE_CASE_TEXTS,
        long_text,
        "All rights reserved. " * 3000,
    ]
    results = scan_licences(documents(spark, enumerate(texts))).collect()
    return [row[1:] for row in sorted(results)]


@pytest.mark.parametrize("number", range(len(EXPECTED_LICENCES_BY_NOTICE)))
def test_detects_licences_from_ordered_sentences(scanned, number):
    _, licences, category = scanned[number]
    assert (" ".join(licences), category) == list(EXPECTED_LICENCES_BY_NOTICE.values())[
        number
    ]


def test_reports_matched_sentences(scanned):
    sentences, *_ = scanned[
        list(EXPECTED_LICENCES_BY_NOTICE).index(
            PREAMBLE + BSD_GRANT + BSD_SOURCE + BSD_BINARY
        )
    ]
    assert sentences == ["Copyright", "AllRights", "BsdGrant", "BsdSource", "BsdBinary"]


def test_edge_case_texts_have_no_licence_and_long_texts_are_fully_scanned(scanned):
    *edge_cases, long_text, repeated = scanned[len(EXPECTED_LICENCES_BY_NOTICE) :]
    assert edge_cases == [([], [], "none")] * len(EDGE_CASE_TEXTS)
    assert (long_text[1], repeated[2]) == (["MIT"], "proprietary")


def test_scans_every_row_without_shuffle(spark):
    df = spark.createDataFrame([(None, "License: MIT")] * 2, "doc_id long, text string")
    assert scan_licences(df).collect() == [(None, ["MIT"], ["MIT"], "permissive")] * 2
    assert scan_licences(df.limit(0)).collect() == []
    assert "Exchange" not in get_physical_plan(scan_licences(df))
