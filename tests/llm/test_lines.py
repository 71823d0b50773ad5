"""Tests for cuckoo filters and the line index, which is checked against a full recount."""

import string
from collections import defaultdict

import numpy as np
import pytest

from lakeveil.errors import SettingsError
from lakeveil.llm import queries
from lakeveil.llm.cuckoo import CuckooFilter
from lakeveil.llm.lines import LineIndex
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_equals_sql

FOOTER = "All rights reserved by the made-up publisher."
NOTICE = "É" * 40
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_deduplicate_lines(rows, indexed_rows):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    expected = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < 5
            or doc_id in (None, max(doc_ids_by_line[normalize(line)]))
        ]
        expected[doc_id, text] = (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )
    return expected


def check(spark, index, rows, indexed_rows, **options):
    result = index.clean(
        documents(spark, rows, ["n_dropped", "key"]), **options
    ).collect()
    assert len(result) == len(rows)
    actual = {(r.doc_id, r.text): (r.n_lines, r.n_dropped, r.kept_text) for r in result}
    assert actual == reference_deduplicate_lines(rows, indexed_rows)
    assert_extra_columns_preserved(result)
    return sum(row.n_dropped for row in result)


def test_cuckoo_filter_insert_lookup_and_remove():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 110_000)
    cuckoo_filter = CuckooFilter(CuckooFilter.of(hashes[:10_000]).to_bytes())
    assert cuckoo_filter.contains(hashes[:10_000]).all()
    assert cuckoo_filter.contains(hashes[10_000:]).mean() < 0.001
    cuckoo_filter.remove(hashes[:5_000])
    assert (
        cuckoo_filter.contains(hashes[5_000:10_000]).all()
        and cuckoo_filter.contains(hashes[:5_000]).sum() < 5
    )
    assert not CuckooFilter().add(hashes[:5])


def test_edge_cases_and_thresholds_with_all_some_or_no_filters(
    spark, as_on_a_cluster, tmp_path
):
    rows = [
        *(
            (n, f"{generate_text(n, 9)}\n{FOOTER}\n{NOTICE}\n{NOTICE[1:]}\n")
            for n in range(5)
        ),
        (5, f"\t{FOOTER.upper()} \r\n{NOTICE.lower()}\n{FOOTER}"),
        (6, f"{FOOTER}\n{FOOTER}"),
        (None, FOOTER),
        (1, FOOTER),
        *[(20, generate_text("four", 12))] * 3,
        *((n, generate_text("four", 12)) for n in (21, 22, 23)),
        *make_edge_case_rows(),
    ]
    index = LineIndex(spark, str(tmp_path / "index"), shards=4)
    index.insert(documents(spark, rows))
    for max_filter_bytes in (1 << 20, 8, 0):
        assert check(spark, index, rows, rows, max_filter_bytes=max_filter_bytes) == 12


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    def build_text(doc_id):
        line_ids = [
            line_id for line_id in range(40) if (doc_id + 1) % (line_id % 4 + 1) == 0
        ]
        return "\n".join(generate_text(line_id, 12) for line_id in line_ids)

    path = str(tmp_path / "index")
    rows = [(doc_id, build_text(doc_id)) for doc_id in range(16)]
    LineIndex(spark, path, shards=2).insert(documents(spark, rows[:6]))
    index = LineIndex(spark, path)
    index.insert(documents(spark, rows[4:]))
    assert check(spark, index, rows, rows) > 0

    index.delete(
        spark.createDataFrame([(15,), (14,), (2,), (None,), (99,)], "doc_id long")
    )
    remaining_rows = [row for row in rows if row[0] not in (15, 14, 2)]
    assert check(spark, LineIndex(spark, path), remaining_rows, remaining_rows) > 0
    index.delete(documents(spark, rows[4:]))
    assert check(spark, index, rows, []) == 0
    assert {row.keeper for row in index.counts().collect()} == {3}
    with pytest.raises(SettingsError):
        LineIndex(spark, path, min_docs=2)


def test_handles_empty_input_and_empty_index(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "index"))
    assert check(spark, index, [(1, FOOTER)], []) == 0
    index.insert(documents(spark, []))
    assert index.clean(documents(spark, [])).count() == 0


def test_dedup_lines_matches_reference_sql(spark, data_dir):
    assert_equals_sql(
        queries.dedup_lines(spark, data_dir), queries.DEDUP_LINES_SQL, data_dir
    )


def test_deleting_documents_is_equivalent_to_never_indexing_them(spark, data_dir):
    result_df = queries.withdraw_toxic_documents(spark, data_dir)
    assert_equals_sql(result_df, queries.WITHDRAW_TOXIC_DOCUMENTS_SQL, data_dir)
