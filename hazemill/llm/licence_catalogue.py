"""Default catalogue for licence scanning: short licence texts, standard headers and notices."""

import json
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    inline,
    lit,
    regexp_replace,
    replace,
)

# Licence categories in ascending precedence, from least informative to most restrictive. A bare
# "all rights reserved" ranks lowest, because any accompanying licence grants some rights.
TERMS = (
    "reserved",
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
)


def _gnu_aliases(abbreviation: str, title: str, version: str) -> list[str]:
    return [
        f"{name} {prefix}{number}"
        for name in (abbreviation, f"GNU {abbreviation}", f"GNU {title}")
        for prefix in ("", "v", "version ")
        for number in (version, version.removesuffix(".0"))
    ]


def _creative_commons_aliases(title: str) -> list[str]:
    return [f"Creative Commons {title} 4.0{scope}" for scope in ("", " International")]


# Maps each SPDX identifier to its (terms, aliases).
_LICENCES = {
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"]),
    "Unlicense": ("public-domain", []),
    "MIT": ("permissive", ["MIT License (MIT)"]),
    "ISC": ("permissive", []),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache License 2.0", "Apache License, Version 2.0"]),
    "CC-BY-4.0": ("permissive", _creative_commons_aliases("Attribution")),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    ),
    "LGPL-2.1-only": (
        "copyleft",
        _gnu_aliases("LGPL", "Lesser General Public License", "2.1"),
    ),
    "LGPL-3.0-only": (
        "copyleft",
        _gnu_aliases("LGPL", "Lesser General Public License", "3.0"),
    ),
    "GPL-2.0-only": ("copyleft", _gnu_aliases("GPL", "General Public License", "2.0")),
    "GPL-2.0-or-later": (
        "copyleft",
        _gnu_aliases("GPL", "General Public License", "2 or later"),
    ),
    "GPL-3.0-only": ("copyleft", _gnu_aliases("GPL", "General Public License", "3.0")),
    "GPL-3.0-or-later": (
        "copyleft",
        _gnu_aliases("GPL", "General Public License", "3 or later"),
    ),
    "AGPL-3.0-only": (
        "copyleft",
        _gnu_aliases("AGPL", "Affero General Public License", "3.0"),
    ),
    "CC-BY-SA-4.0": ("copyleft", _creative_commons_aliases("Attribution-ShareAlike")),
    "CC-BY-ND-4.0": (
        "no-derivatives",
        _creative_commons_aliases("Attribution-NoDerivatives"),
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        _creative_commons_aliases("Attribution-NonCommercial"),
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        _creative_commons_aliases("Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-NC-ND-4.0": (
        "non-commercial",
        _creative_commons_aliases("Attribution-NonCommercial-NoDerivatives"),
    ),
    "LicenseRef-All-Rights-Reserved": ("reserved", []),
}
# A notice consists of one phrase from each tuple, followed by a licence title.
_NOTICE_PHRASES = (
    ("", "This work is", "This project is", "This file is"),
    ("licensed under", "released under", "distributed under", "available under"),
)


def _build_catalogue_entry(licence: str, terms: str, aliases: list[str]) -> dict:
    # "A GPL" would collide with "AGPL" once whitespace is stripped.
    articles = ("", "the", "a") if licence.startswith("CC") else ("", "the")
    body_path = resources.files(__package__) / "licence_texts" / f"{licence}.txt"
    return {
        "licence": licence,
        "terms": terms,
        "titles": list(
            map(" ".join, product(articles, [licence, *aliases], ("", "License")))
        ),
        "body": body_path.read_text(encoding="utf-8") if body_path.is_file() else None,
    }


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with columns ``licence``, ``terms`` and ``text``.

    Each licence has rows for its SPDX tag, its notices, and its short text or standard header with
    and without a title. To match the full texts of long licences, union with :func:`read_licences`.
    """
    entries_json = json.dumps(
        [_build_catalogue_entry(licence, *info) for licence, info in _LICENCES.items()]
    )
    entry_schema = "licence string, terms string, titles array<string>, body string"
    spdx_tag = concat(lit("SPDX-License-Identifier: "), "licence")
    notices = (
        concat_ws(" ", *map(lit, phrases), "title")
        for phrases in product(*_NOTICE_PHRASES)
    )
    titled_body = concat("title", lit("\n"), "body")
    texts = array(
        spdx_tag, replace(spdx_tag, lit("-only")), "body", titled_body, *notices
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(from_json(lit(entries_json), f"array<struct<{entry_schema}>>")))
        .withColumn("title", explode("titles"))
        .select("licence", "terms", explode(array_compact(texts)).alias("text"))
    )


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of full texts, such as the SPDX licence list's ``text/``.

    The licence identifier comes from the file name. ``terms`` is null unless the licence is built in.
    """
    terms_by_licence = create_map(
        *(lit(x) for name, info in _LICENCES.items() for x in (name, info[0]))
    )
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    texts_df = spark.read.text(folder, wholetext=True).select(
        licence, terms_by_licence[licence], "value"
    )
    return texts_df.toDF("licence", "terms", "text")
