"""Tests for greedy string tiling and benchmark contamination detection."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeveil.llm import queries
from lakeveil.llm.decontamination import (
    OverlapConfig,
    SeedIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    hash_tokens,
)
from lakeveil.llm.tiling import greedy_string_tiling
from lakeveil.llm.words import mix, rolling_hashes
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_TEXT = generate_text("item", 40)
BENCHMARK_CHUNKS = [
    " ".join(BENCHMARK_TEXT.split()[start : start + 8]) for start in range(0, 40, 8)
]
BENCHMARK_ITEMS = [
    *[(1, BENCHMARK_TEXT)] * 2,
    (2, generate_text("other", 20)),
    (3, "one"),
    (4, None),
    (None, generate_text("n", 7)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_start, text_start):
        pairs = zip(pattern[pattern_start:], text[text_start:])
        return next((n for n, (a, b) in enumerate([*pairs, (0, 1)]) if a != b))

    while True:
        matches = [
            (-match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        neg_length, pattern_start, text_start = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((pattern_start, text_start, -neg_length))
        (
            pattern[pattern_start : pattern_start - neg_length],
            text[text_start : text_start - neg_length],
        ) = [-1] * -neg_length, [-2] * -neg_length


@settings(max_examples=200, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 5))
def test_tiling_matches_reference_implementation(pattern, text, min_match):
    tiles = greedy_string_tiling(
        mix(np.array(pattern, int)), mix(np.array(text, int)), min_match
    )
    assert tiles == reference_greedy_tiling(pattern, text, min_match)


def build_and_match_seeds(items, text, config):
    """Return the items' seed index, the text's token hashes and the seeds found in the text."""
    seed_index = SeedIndex(
        pa.table({"item_id": range(len(items)), "text": items}), config
    )
    tokens, _ = hash_tokens(pa.array([text]))
    window_hashes = rolling_hashes(tokens, config.min_match)
    return seed_index, tokens, window_hashes[seed_index.known(window_hashes)]


TEXT_STRATEGY = st.text("abc", max_size=16)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=8),
    TEXT_STRATEGY,
    st.integers(1, 4),
    st.integers(1, 4),
)
def test_join_on_rare_seeds_finds_all_leaks(items, text, min_match, coverage_quarters):
    config = OverlapConfig(coverage_quarters / 4, min_match, min_tokens=1)
    seed_index, tokens, matched_seeds = build_and_match_seeds(
        [" ".join(item) for item in items], " ".join(text), config
    )
    covered_counts = [
        sum(tile[2] for tile in reference_greedy_tiling(item, text, min_match))
        for item in items
    ]
    expected_ids = [
        n
        for n, item in enumerate(items)
        if item and 4 * covered_counts[n] >= coverage_quarters * len(item)
    ]
    assert [
        leak["item_id"] for leak in seed_index.leaks(tokens, matched_seeds)
    ] == expected_ids


def test_shared_template_yields_no_candidates_but_counts_towards_coverage():
    template = generate_text("template", 14)
    items = [f"{template} {generate_text(n, 16)}" for n in range(500)]
    seed_index, _, matched_seeds = build_and_match_seeds(
        items, f"{template} and nothing else", OverlapConfig()
    )
    assert len(matched_seeds) and not len(seed_index.joined_items(matched_seeds))

    seed_index, tokens, matched_seeds = build_and_match_seeds(
        items, " ".join(items[7].split()[:21]), OverlapConfig()
    )
    assert (7, 0.7) in [
        (leak["item_id"], leak["coverage"])
        for leak in seed_index.leaks(tokens, matched_seeds)
    ]
    assert len(seed_index.joined_items(matched_seeds)) < 10


@pytest.mark.parametrize("block_chars", [1_000_000, 200])
def test_flags_verbatim_reordered_and_edited_items_among_edge_case_rows(
    spark, block_chars
):
    expected_leaks = {
        (0, f"{generate_text(1, 30_000)} {BENCHMARK_TEXT}"): ([1], 1.0),
        (1, f" {generate_text(2, 7)} ".join(reversed(BENCHMARK_CHUNKS))): ([1], 1.0),
        (2, BENCHMARK_TEXT.upper().replace(" ", "—“\n")): ([1], 1.0),
        (3, " ".join(BENCHMARK_TEXT.split()[:20])): ([1], 0.5),
        (4, f"{BENCHMARK_CHUNKS[4]} zzz {BENCHMARK_CHUNKS[0]} {BENCHMARK_CHUNKS[2]}"): (
            [1],
            0.6,
        ),
        (5, f"{BENCHMARK_TEXT} {generate_text('other', 20)} {BENCHMARK_TEXT}"): (
            [1, 2],
            1.0,
        ),
        (6, generate_text("n", 7)): ([], 1.0),
        (None, BENCHMARK_TEXT): ([1], 1.0),
    }
    clean_rows = [
        (3, " ".join(BENCHMARK_TEXT.split()[:19])),
        (7, f"{BENCHMARK_CHUNKS[0]} " * 9),
        (8, generate_text("n", 6)),
    ]
    rows = [
        *expected_leaks,
        (None, BENCHMARK_TEXT),
        *clean_rows,
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows, ["coverage", "contaminated"])
    result = flag_contaminated(
        docs_df, benchmark(spark), OverlapConfig(block_chars=block_chars)
    ).collect()
    assert len(result) == len(rows)
    assert_extra_columns_preserved(result)
    for row in result:
        assert row.contaminated == ((row.doc_id, row.text) in expected_leaks)
        assert (row.item_ids, row.coverage) == expected_leaks.get(
            (row.doc_id, row.text), ([], 0.0)
        )


def test_tiles_report_match_offsets_and_lengths(spark):
    docs_df = documents(
        spark,
        [
            (
                1,
                f"{BENCHMARK_CHUNKS[3]} {BENCHMARK_CHUNKS[4]} between {BENCHMARK_CHUNKS[0]}",
            )
        ],
    )
    (leak,) = find_leaks(docs_df, benchmark(spark)).collect()
    assert [tuple(tile) for tile in leak.tiles] == [(0, 17, 8), (24, 0, 16)]


def test_drops_contaminated_rows_and_handles_empty_inputs(spark):
    docs_df = documents(
        spark, [(1, BENCHMARK_TEXT), (2, None), (2, None)], ["contaminated"]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [2, 2]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 3
    assert drop_contaminated(documents(spark, []), benchmark(spark)).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [
        normalize(row.text)
        for row in queries.load(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        r.doc_id: normalize(r.text)
        for r in queries.load(spark, data_dir, "documents").collect()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_rows = (
        queries.flag_benchmark_leaks(spark, data_dir).filter("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in flagged_rows} == expected_ids
