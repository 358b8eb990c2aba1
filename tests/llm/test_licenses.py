import hashlib
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import jobs, license_texts
from flowsieve.llm.licenses import canonical_digest, known_licenses, scan_licenses
from flowsieve.workspace import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_pandas_by_doc_id,
    prose,
    table,
    create_texts_df,
)

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
NUMBERED_BSD_CLAUSES = "\n".join(
    f"{number}. {clause}" for number, clause in enumerate(license_texts.BSD_CLAUSES, 1)
)
COMMENTED_MIT_LICENSE = "\r\n".join(
    f" * {line}" for line in textwrap.wrap(license_texts.MIT.upper(), 41)
)

# Each case is (text, expected licenses, match scope). The copyright holders are fictitious.
CASES = {
    "verbatim": (license_texts.MIT, ["MIT"], "text"),
    "with title": (
        f"The MIT License (MIT)\n\nCopyright © 2031 Nobody\n\n{license_texts.MIT}",
        ["MIT"],
        "text",
    ),
    "rewrapped as a comment": (
        f"/*\r\n * (c) 2031 Nobody\r\n{COMMENTED_MIT_LICENSE}\r\n */",
        ["MIT"],
        "text",
    ),
    "other spellings": (
        license_texts.ZLIB.replace("acknowledgment", "acknowledgement"),
        ["Zlib"],
        "text",
    ),
    "numbered, with reserved rights": (
        "Copyright (c) 2031, Nobody.\nAll rights reserved.\n\n"
        + license_texts.BSD.format(clauses=NUMBERED_BSD_CLAUSES)
        .replace("HOLDER OR", "OWNER OR")
        .replace(" and use", " & use"),
        ["BSD-3-Clause"],
        "text",
    ),
    "one word changed": (
        license_texts.MIT.replace("free of charge", "for a charge"),
        [],
        None,
    ),
    "a paragraph in prose": (
        f"{prose(1)}\n\n{license_texts.APACHE_HEADER}\n\n{prose(2)}",
        ["Apache-2.0"],
        "passage",
    ),
    "a notice": (
        f"{prose(1)}\n# this file is distributed under the terms of the GNU GPL v2",
        ["GPL-2.0"],
        "passage",
    ),
    "a tag": (
        f"// SPDX-License-Identifier: LGPL-2.1-or-later\n{prose(1)}",
        ["LGPL-2.1"],
        "passage",
    ),
    "several notices": (
        "Released under the MIT licence.\n© 2031 Nobody. All rights reserved.\nLicensed under CC BY-NC 4.0.",
        [ALL_RIGHTS_RESERVED_ID, "CC-BY-NC-4.0", "MIT"],
        "passage",
    ),
    "a mere mention": ("This work is not licensed under the MIT License.", [], None),
    "an unknown version": ("Licensed under the Apache License, Version 3.0.", [], None),
    "only a copyright line": ("Copyright 2031 Nobody", [], None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return to_pandas_by_doc_id(
        scan_licenses(
            create_texts_df(
                spark, [text for text, _, _ in CASES.values()] + EDGE_CASE_TEXTS
            )
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_matches_only_explicitly_stated_licenses(scanned, case):
    row, (_, licenses, scope) = scanned.loc[list(CASES).index(case)], CASES[case]
    assert (list(row.licenses), row.license, row.scope) == (
        licenses,
        next(iter(licenses), None),
        scope,
    )


def test_edge_case_texts_have_no_license(scanned):
    edge_cases = scanned.iloc[len(CASES) :]
    assert (
        len(edge_cases) == len(EDGE_CASE_TEXTS)
        and edge_cases.license.isna().all()
        and edge_cases.category.isna().all()
    )
    canonical_forms = [b"", b"", b"", b"one", b"twowords", b"twowords"]
    assert list(edge_cases.digest[:6]) == [
        hashlib.sha256(form).hexdigest() for form in canonical_forms
    ]


def test_known_licenses_have_no_digest_collisions(spark):
    digest = F.coalesce("digest", canonical_digest(F.col("text")))
    licenses_by_digest = (
        known_licenses(spark).groupBy(digest).agg(F.collect_set("license").alias("all"))
    )
    assert licenses_by_digest.where(F.size("all") > 1).collect() == []


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system keeps no folder of licence texts",
)
def test_long_licenses_match_in_full_regardless_of_formatting(spark):
    cases = []
    for name in sorted({name for name, _, _ in license_texts.LONG_LICENSES}):
        candidate_paths = (
            SYSTEM_LICENSES_DIR / filename
            for filename in (name, name.removesuffix(".0"), name.split("-")[0])
        )
        text = next(filter(Path.exists, candidate_paths)).read_text()
        # The copyright holder is fictitious.
        reformatted = "Copyright 2031 Nobody\r\n" + text.replace(
            "License", "LICENCE"
        ).replace("\n", "\r\n# ")
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (text, name),
            (reformatted, name),
            (without_appendix, name),
            (text.replace(" not ", " ", 1), None),
        ]
    result = to_pandas_by_doc_id(
        scan_licenses(create_texts_df(spark, [text for text, _ in cases]))
    )
    assert [
        row.license if row.scope == "text" else None for row in result.itertuples()
    ] == [name for _, name in cases]


def test_custom_catalog_with_duplicate_and_null_ids(spark, nothing_fits):
    entries = [
        ("House", "proprietary", "House rules apply"),
        ("Open", "permissive", "House rules apply!"),
    ]
    catalog = create_small_dataframe(
        spark,
        [*entries, ("Blank", None, None)],
        "license string, category string, text string",
    )
    rows = [
        (1, "HOUSE  rules apply", 0),
        (1, prose(1), 0),
        (None, "house-rules apply", 0),
        (2, None, 0),
        (2, None, 0),
    ]
    result = scan_licenses(
        create_small_dataframe(spark, rows, "doc_id long, text string, digest int"),
        catalog,
    )
    expected = {(1, "House", "passage"), (None, "House", "text"), (2, None, None)}
    assert sorted(
        map(tuple, result.select("doc_id", "license", "scope").collect()), key=str
    ) == sorted(expected, key=str)


def test_job_finds_all_notices_without_python_udfs(spark, medium_dir):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
    }
    expected = table(medium_dir, "documents").text.map(
        lambda text: {*map(license_by_notice.get, text.split("\n"))} - {None}
    )
    result = jobs.license_scan(spark, medium_dir)
    assert (
        to_pandas_by_doc_id(result).licenses.map(set).to_dict() == expected.to_dict()
        and expected.map(len).sum() > 0
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
