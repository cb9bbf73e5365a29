"""Licence detection tests. The copyright lines and the in-house licence are fictional."""

import textwrap
from importlib import resources

import pytest
from pyspark.sql.functions import col, count_distinct

from hazemill.llm.licence_catalogue import known_licences, read_licences
from hazemill.llm.licences import canonical_digest, scan_licences
from tests.llm import corpora

MIT, BSD, APACHE = (
    (resources.files("hazemill.llm") / "licence_texts" / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
)
PLAIN_PROSE = corpora.prose(0)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
CASES = [
    (MIT, True, ["MIT"], "permissive"),
    (
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Ada Example\n\n{MIT}",
        True,
        ["MIT"],
        "permissive",
    ),
    (
        textwrap.indent(textwrap.fill(MIT.upper(), 23), " * "),
        True,
        ["MIT"],
        "permissive",
    ),
    (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        True,
        ["MIT"],
        "permissive",
    ),
    (MIT.replace('"', "“").replace("\n", "\r\n"), True, ["MIT"], "permissive"),
    (MIT.replace("free of charge", "for a fee"), False, [], None),
    (f"{MIT} Not for evil.", False, [], None),
    (
        "© Example Ltd\nAll rights reserved.\n\n"
        + BSD.replace("2.", "(b)").replace("holder", "owner"),
        True,
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
    ),
    (
        "// Copyright The Example Authors\n" + APACHE.replace("http", "https"),
        True,
        ["Apache-2.0"],
        "permissive",
    ),
    (
        f"{PLAIN_PROSE}\n\nThis work is licensed under\nthe GNU GPL v3+.\n\n{PLAIN_PROSE}",
        False,
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    (
        f"{PLAIN_PROSE}\nCopyright 2031 Ada. Released under the MIT licence.",
        False,
        ["MIT"],
        "permissive",
    ),
    (
        f"Copyright 2031 Ada. All rights reserved.\n{PLAIN_PROSE}",
        False,
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    (
        f"Licensed under CC BY-NC 4.0.\n{PLAIN_PROSE}\n# SPDX-License-Identifier: MIT\n"
        * 3,
        False,
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    ),
    (
        f"{corpora.prose(1, 100_000)}\nLicensed under GPLv2",
        False,
        ["GPL-2.0-only"],
        "copyleft",
    ),
    ("This is not released under the MIT License.", False, [], None),
    ("Licensed under the Apache License, Version 1.0.", False, [], None),
    ("Copyright 2031 Ada", False, [], None),
    *(
        (text, False, [], None)
        for text in [PLAIN_PROSE, "\r" * 1_000_000, *corpora.EDGE_CASE_TEXTS]
    ),
]


@pytest.mark.parametrize("huge", [False, True])
def test_matches_equivalent_text_but_not_modified_terms(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
        request.getfixturevalue("configure")(
            "spark.sql.execution.arrow.maxRecordsPerBatch", 10_000
        )
    docs = corpora.make_documents(spark, [text for text, *_ in CASES])
    report = scan_licences(docs, known_licences(spark))
    assert not corpora.uses_python_udf(report)
    actual = [
        (row["is_licence"], row["licences"], row["terms"])
        for row in corpora.collect_sorted_by_id(report)
    ]
    assert actual == [case[1:] for case in CASES]


def test_each_catalogue_digest_maps_to_one_licence(spark):
    by_digest = known_licences(spark).groupBy(canonical_digest(col("text")))
    assert by_digest.agg(count_distinct("licence").alias("n")).filter("n > 1").isEmpty()


def test_supports_custom_catalogue(spark):
    rows = [
        ("House", "internal", "Keep it, in the house!"),
        ("Blank", None, None),
        (None, None, "x"),
    ]
    catalogue = spark.createDataFrame(rows, "licence string, terms string, text string")
    docs = corpora.make_documents(spark, ["KEEP IT IN\nTHE HOUSE", "", "x"])
    actual = [
        (row["licences"], row["terms"])
        for row in corpora.collect_sorted_by_id(scan_licences(docs, catalogue))
    ]
    assert actual == [(["House"], "internal"), ([], None), ([], None)]


def test_loads_additional_licence_texts_from_directory(spark, tmp_path):
    texts = {"MPL-2.0": corpora.prose(5, 3000), "House": corpora.prose(6)}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalogue = known_licences(spark).union(read_licences(spark, str(tmp_path)))
    docs = corpora.make_documents(
        spark, [textwrap.fill(text) for text in texts.values()]
    )
    report = scan_licences(docs, catalogue).orderBy("doc_id").drop("doc_id", "digest")
    assert report.collect() == [
        (True, ["MPL-2.0"], "copyleft"),
        (True, ["House"], None),
    ]
