"""Tests for license detection on real-world notice wording. Copyright holders are fictional."""

from __future__ import annotations

from flowgauge.llm import plans
from flowgauge.llm.license_catalog import ALL_RIGHTS_RESERVED, DEFAULT_CATALOG
from flowgauge.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_prose,
)

BSD = """ * Copyright (c) 2020 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used
 *    to endorse or promote products derived from this software.\n"""
BSD_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
)
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL = """# This program is free software; you can redistribute it and/or modify it
# under the terms of the GNU Lesser General Public License as published by the Free Software
# Foundation; either version 2.1 of the License, or (at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""

NOTICES = {
    BSD
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE
    + BSD_DISCLAIMER: ([ALL_RIGHTS_RESERVED], "proprietary"),
    MIT: (["MIT"], "permissive"),
    GPL: (["LGPL-2.1-or-later"], "weak_copyleft"),
    "// SPDX-License-Identifier: GPL-2.0+ OR MIT": (
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    "Released under GPLv3": (["GPL-3.0-only"], "copyleft"),
    "Licensed under the MIT licence or Apache License 2.0.": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "Shared under Creative Commons Attribution-ShareAlike 4.0": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Use it under a licence of our own.": ([], "unknown"),
    "They studied under a tree at MIT, and an Apache helicopter flew by.": ([], "none"),
    f"{generate_prose(0, 300_000)}\nAll rights reserved.": (
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    "Released under the MIT License. " * 5000: (["MIT"], "permissive"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}

# Notices recommended by each license's steward, plus the titles of full license texts.
STANDARD_NOTICES = {
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a "
    "copy of the MPL was not distributed with this file, You can obtain one.": [
        "MPL-2.0"
    ],
    "Made available under the terms of the Eclipse Public License v. 2.0 which is": [
        "EPL-2.0"
    ],
    "The ASF licenses this file\n# to You under the Apache License, Version 2.0": [
        "Apache-2.0"
    ],
    "Permission is granted to copy, distribute and/or modify this document under the terms of the "
    "GNU Free Documentation License, Version 1.3 or any later version": [
        "GFDL-1.3-or-later"
    ],
    "Available under the Creative Commons Attribution-ShareAlike License 4.0;": [
        "CC-BY-SA-4.0"
    ],
    "This database is made available under the Open Database License.": ["ODbL-1.0"],
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": [
        "OFL-1.1"
    ],
    "Licensed under the EUPL, Version 1.2": ["EUPL-1.2"],
    "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": [
        "AGPL-3.0-only"
    ],
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999": [
        "LGPL-2.1-only"
    ],
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["LGPL-3.0-only"],
    "SPDX-License-Identifier: MIT-0 OR 0BSD": ["MIT-0", "0BSD"],
    f"{ISC}, provided that the above copyright notice and this permission notice appear in all "
    f"copies.\n{BSD_DISCLAIMER}": ["ISC"],
    f"{ISC}.\n{BSD_DISCLAIMER}": ["0BSD"],
    f'{BSD}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}THIS SOFTWARE IS PROVIDED BY EXAMPLE INC. "AS IS".': [
        "BSD-2-Clause"
    ],
    "Licence: https://creativecommons.org/licenses/by-nc-nd/3.0/de/": [
        "CC-BY-NC-ND-3.0"
    ],
    "Released under <https://opensource.org/licenses/MIT>": ["MIT"],
    "Read about it at https://creativecommons.org/licenses/by/4.0/": [],
    "This document may not be used under the GPL.": [],
}


def test_detects_standard_notices(spark):
    rows = collect_by_doc_id(scan_licenses(make_documents_df(spark, STANDARD_NOTICES)))
    assert {row["text"]: row["licenses"] for row in rows} == STANDARD_NOTICES


def test_detects_licenses_and_categories(spark):
    rows = collect_by_doc_id(scan_licenses(make_documents_df(spark, NOTICES)))
    assert [(row["licenses"], row["license_category"]) for row in rows] == list(
        NOTICES.values()
    )
    expected_sentences = (
        "copyright rights_reserved bsd_permission bsd_source bsd_binary as_is"
    )
    assert rows[1]["license_sentences"] == expected_sentences.split()


def test_detects_every_versioned_license_by_spdx_id(spark):
    spdx_ids = [
        entry.identifier
        for entry in DEFAULT_CATALOG.licenses
        if "." in entry.identifier
    ]
    notices_df = make_documents_df(
        spark, [f"SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids]
    )
    assert [
        row["licenses"] for row in collect_by_doc_id(scan_licenses(notices_df))
    ] == [[spdx_id] for spdx_id in spdx_ids]


def test_document_licenses_plan_detects_notices_in_corpus(spark, site_tables):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    corpus = collect_by_doc_id(plans.read_table(spark, site_tables, "documents"))
    rows = collect_by_doc_id(plans.document_licenses(spark, site_tables))
    for row, document in zip(rows, corpus, strict=True):
        expected = [
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in document["text"]
        ]
        if expected or " under " not in document["text"]:
            assert row["licenses"] == ",".join(expected)
