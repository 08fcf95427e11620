"""Tests for license detection. The copyright holders and modified licenses are fictional."""

import re
import textwrap
from pathlib import Path

import pytest

from sitewarden.catalog import load_sql_definitions
from sitewarden.llm import queries
from sitewarden.llm.license_texts import FULL_TEXTS, RIGHTS_RESERVED, built_in_texts
from sitewarden.llm.licenses import read_catalog, scan_licenses
from tests.support import (
    connect_duckdb,
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def collect_license_findings(df, catalog=None):
    return [row[1:] for row in collect_sorted_rows(scan_licenses(df, catalog))]


def test_each_built_in_text_matches_exactly_one_license(documents):
    names, texts = zip(*built_in_texts(), strict=True)
    assert collect_license_findings(documents(texts)) == [
        ([name], True) for name in names
    ]


def test_ignores_case_layout_copyright_lines_and_spelling_variants(documents):
    comment = textwrap.indent(textwrap.fill(" ".join(MIT.split()), 50), " * ")
    variants = [
        f"MIT Licence\n\nCopyright (c) 2019-2024 Quen Varlo\n© 2020 Others\n{MIT}",
        f"/*\r\n * Copyright 2021 Example Ltd. All rights reserved.\r\n{comment}\r\n */",
        MIT.upper().replace('"', "“"),
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDER", "OWNER"),
    ]
    assert collect_license_findings(documents(variants)) == [(["MIT"], True)] * 4
    bulleted = "Copyright <YEAR> <OWNER>\nAll rights reserved.\n" + re.sub(
        r"\n\d\.", "\n *", BSD
    )
    assert collect_license_findings(documents([bulleted])) == [(["BSD-3-Clause"], True)]


def test_matches_long_licenses_on_full_text(documents):
    spdx_named_files = [
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.2",
        "GFDL-1.3",
        "LGPL-2.1",
        "MPL-1.1",
        "MPL-2.0",
    ]
    spdx_ids = {name: name for name in spdx_named_files}
    spdx_ids |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    license_paths = [Path("/usr/share/common-licenses", name) for name in spdx_ids]
    if not all(path.exists() for path in license_paths):
        pytest.skip("this system has no copies of the common licences")
    texts = [path.read_text() for path in license_paths]
    assert collect_license_findings(documents(texts)) == [
        ([name], True) for name in spdx_ids.values()
    ]
    terms, appendix = texts[0].split("APPENDIX")
    header = appendix[appendix.index("Copyright [yyyy]") :]
    assert (
        collect_license_findings(documents([terms, header]))
        == [(["Apache-2.0"], True)] * 2
    )
    modified_df = documents([text.replace(" not ", " ", 1) for text in texts])
    assert not any(
        is_license_text for _, is_license_text in collect_license_findings(modified_df)
    )


def test_modified_license_texts_do_not_match(documents):
    modified_texts = [
        MIT.replace("is hereby", "is not hereby"),
        MIT + "Only for good.",
        MIT[:-30],
        "Not licensed under the MIT License.",
        "Licensed under the Apache License, Version 3.0.",
    ]
    assert collect_license_findings(documents(modified_texts)) == [([], False)] * 5


def test_detects_line_and_paragraph_notices_anywhere_in_document(documents):
    long_text = "Some prose.\n" * 50_000 + "// SPDX-License-Identifier: MPL-2.0"
    wrapped_text = "Hi.\n\nThis file is released under the terms\nof the GPLv3.\n\nAll rights reserved"
    assert collect_license_findings(documents([long_text, wrapped_text])) == [
        (["MPL-2.0"], False),
        (["GPL-3.0", RIGHTS_RESERVED], False),
    ]


def test_reads_custom_catalog_from_directory(spark, documents, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "You may analyze this program.\nKeep it in the centre."
    )
    (tmp_path / "Blank.txt").write_text("Copyright 2020 Nobody\n")
    df = documents(["YOU MAY ANALYSE THIS PROGRAMME; keep it in the center", "", MIT])
    catalog = read_catalog(spark, str(tmp_path))
    assert collect_license_findings(df, catalog) == [
        (["House-1.0"], True),
        ([], False),
        ([], False),
    ]


def test_edge_case_documents_yield_one_row_per_id_with_no_licenses(odd_documents):
    ids = collect_sorted_rows(odd_documents.select("doc_id").distinct())
    assert collect_sorted_rows(scan_licenses(odd_documents)) == [
        (doc_id, [], False) for doc_id, in ids
    ]
    assert scan_licenses(odd_documents.limit(0)).isEmpty()


def test_sample_licenses_match_reference_sql(spark, larger_sample):
    connection = connect_duckdb(larger_sample)
    connection.sql(f"CREATE VIEW documents AS FROM '{larger_sample}/documents.parquet'")
    expected = connection.sql(
        load_sql_definitions(["llm"])["verbatim_license_notices"]
    ).fetchall()
    result_df = queries.scan_licenses(spark, larger_sample)
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sort_rows(expected)
    assert "BroadcastHashJoin" in get_executed_plan(result_df)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
