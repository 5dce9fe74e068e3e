"""Tests that license matching ignores formatting differences but rejects changed wording."""

from __future__ import annotations

import random
import textwrap
from hashlib import sha256

import pyarrow.parquet as pq

from ridegap.llm import queries
from ridegap.llm.license_texts import FULL_TEXTS, KnownLicense, read_licenses
from ridegap.llm.licenses import scan_licenses
from tests.builders import write_files
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents, prose, with_conflicting_columns

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def scan(spark, texts: list, known_licenses=None) -> list[tuple]:
    result_df = scan_licenses(
        make_documents(spark, list(enumerate(texts))), known_licenses
    ).orderBy("doc_id")
    return [(row.licenses, row.is_license_text) for row in result_df.collect()]


def test_matching_ignores_formatting(spark):
    # The copyright holders are fictitious.
    variants = [
        MIT.upper().replace("\n", "\r\n"),
        f"MIT License\n\nCopyright (c) 2021 A. Nobody\n© 2022 Nobody Else\n\n{MIT}",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace("NONINF", "NON-INF")
        .replace(" and ", " & "),
        textwrap.indent(f"Copyright 2020 Nobody\n{MIT}", " * "),
        *(
            textwrap.fill(MIT, width, break_long_words=False)
            for width in range(12, 90, 7)
        ),
    ]
    assert scan(spark, variants) == [(["MIT"], True)] * len(variants)
    bulleted = (
        BSD.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    )
    ((licenses, is_license_text),) = scan(
        spark, [f"Copyright (c) 1999 Nobody\nAll rights reserved.\n\n{bulleted}"]
    )
    assert "BSD-3-Clause" in licenses and is_license_text


def test_matches_only_full_text_paragraph_or_line(spark):
    header = textwrap.indent(FULL_TEXTS["MPL-2.0"], "# ")
    cases = {
        MIT.replace("without restriction", "with restriction"): [],
        MIT + " The Software shall be used for good.": [],
        "This is not released under the MIT License.": [],
        "Notes\nReleased under the MIT Licence!\nMore\nSPDX-License-Identifier: Apache-2.0": [
            "Apache-2.0",
            "MIT",
        ],
        f"{header}\n#\nimport os": ["MPL-2.0"],
        prose(random.Random(1), 100_000)
        + "\nLicensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
    }
    assert scan(spark, list(cases)) == [
        (licenses, False) for licenses in cases.values()
    ]


def test_supports_file_based_ambiguous_and_empty_catalogues(spark, tmp_path):
    known_licenses = read_licenses(
        write_files(tmp_path, {"B.txt": "Do it.", "A.txt": "do it", "Blank.txt": "..."})
    )
    expected = [(["A", "B"], True), (["A", "B"], False), ([], False), ([], False)]
    assert scan(spark, ["DO IT", "x\ndo it", "", MIT], known_licenses) == expected
    assert (
        scan(spark, [MIT], [])
        == scan(spark, [MIT], [KnownLicense("X", "other")])
        == [([], False)]
    )


def test_preserves_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "?"), (3, MIT), (3, MIT), (3, "A  b")]
    result_df = scan_licenses(with_conflicting_columns(make_documents(spark, rows)))
    empty_hash, text_hash = (
        sha256(normalized).hexdigest() for normalized in (b"", b"a b")
    )
    unmatched = [
        (1, empty_hash, [], False),
        (2, empty_hash, [], False),
        (None, empty_hash, [], False),
        (3, text_hash, [], False),
    ]
    assert_rows(result_df.filter("NOT is_license_text"), unmatched)
    assert_rows(
        result_df.filter("is_license_text").select("doc_id", "licenses"),
        [(3, ["MIT"])] * 2,
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_report_finds_license_notices_in_sample_corpus(spark, city_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    docs = pq.read_table(f"{city_dir}/documents.parquet").to_pylist()
    licenses_by_doc = {
        row.doc_id: row.licenses.split(",")
        for row in queries.license_matches(spark, city_dir).collect()
    }
    assert len(licenses_by_doc) == len(docs)
    for notice, license_id in notices.items():
        ids_with_notice = {
            doc["doc_id"] for doc in docs if notice in doc["text"].split("\n")
        }
        ids_with_keyword = {
            doc["doc_id"] for doc in docs if "license" in doc["text"].lower()
        }
        assert (
            set()
            < ids_with_notice
            <= {
                doc_id
                for doc_id in licenses_by_doc
                if license_id in licenses_by_doc[doc_id]
            }
            <= ids_with_keyword
        )
