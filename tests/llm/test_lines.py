from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dnsferry.llm import edits as edit_limits
from dnsferry.llm.arrays import argsort_hashes, mix64
from dnsferry.llm.blocks import ALPHANUMERIC, to_text_block
from dnsferry.llm.corpus import ScratchWorkspace, select_utf8_texts
from dnsferry.llm.crowds import find_large_bucket_edges
from dnsferry.llm.edits import EncodedTexts, within_edits
from dnsferry.llm.hubs import cluster_by_edit_distance
from dnsferry.llm.lines import (
    LineMatchConfig,
    _fingerprint_lines,
    _cluster_similar_lines,
    is_in_simhash_block,
    remove_duplicate_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    create_corpus_df,
    replace_random_words,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows


def simhash_bits(lines: list[str], config: LineMatchConfig) -> np.ndarray:
    return np.unpackbits(
        config.simhashes(to_text_block(pa.array(lines)).words(ALPHANUMERIC)).view(
            np.uint8
        ),
        axis=1,
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force(
    texts: dict[int, str | None], config: LineMatchConfig = LineMatchConfig()
) -> list[tuple]:
    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    normalised = {
        line: " ".join(re.findall(r"(?:[a-z0-9]|[^\0-\x7f])+", line.lower()))
        for line in sum(lines_by_doc.values(), [])
    }
    distinct_lines = sorted(set(normalised.values()) - {""})

    def are_similar(left: str, right: str) -> bool:
        max_edits = max(len(left), len(right)) * (1 - config.min_similarity) + 1e-9
        lower_bound = max(
            (Counter(left) - Counter(right)).total(),
            (Counter(right) - Counter(left)).total(),
        )
        return lower_bound <= max_edits and edit_distance(left, right) <= max_edits

    labels = components(
        distinct_lines,
        (pair for pair in combinations(distinct_lines, 2) if are_similar(*pair)),
    )
    first_seen = {}
    rows = []
    for doc_id, lines in lines_by_doc.items():
        label_by_position = {
            (doc_id, i): labels[normalised[line]]
            for i, line in enumerate(lines)
            if normalised[line]
        }
        removed = [
            position[1]
            for position, label in label_by_position.items()
            if first_seen.setdefault(label, position) != position
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                removed,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
            )
        )
    return rows


def test_line_deduplication_matches_brute_force(spark, workspace):
    rng = Random(3)
    base_lines = [generate_text(rng, rng.randint(4, 20)) for _ in range(25)]
    lines = [
        replace_random_words(rng, rng.choice(base_lines), rng.randint(0, 2))
        for _ in range(200)
    ]
    lines += [
        " ".join(reversed(base_lines[0].split())),
        "ÉCOLE, fermée!",
        "école   fermée",
        "---",
        "---",
        "",
        "tab\tby\r",
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *("\n".join(rng.choices(lines, k=6)) for _ in range(60)),
            "\n".join(lines[-8:]),
        ]
    )
    config = LineMatchConfig(blocks=16, block_bits=16)

    assert collect_sorted_rows(
        remove_duplicate_lines(create_corpus_df(spark, texts), workspace, config)
    ) == brute_force(texts, config)


def test_default_config_has_high_recall_and_no_false_positives(spark, workspace):
    rng = Random(5)

    def add_typos(line: str, num_edits: int) -> str:
        positions = rng.sample(range(len(line)), num_edits)
        return "".join(
            rng.choice("0123456789é") if i in positions else char
            for i, char in enumerate(line)
        )

    # The lines and their typos are synthetic test data.
    scenarios = [
        [
            (line := generate_text(rng, rng.randint(1, 7)), add_typos(line, 1))
            for _ in range(70)
        ],
        [
            (line := generate_text(rng, 30), replace_random_words(rng, line, 3))
            for _ in range(20)
        ],
        [(line := generate_text(rng, 12), add_typos(line, 5)) for _ in range(30)],
    ]
    texts = {
        100 * scenario_id + i: "\n".join(pair)
        for scenario_id, pairs in enumerate(scenarios)
        for i, pair in enumerate(pairs)
    }
    actual, expected = (
        {(doc_id, line) for doc_id, _, removed, _ in rows for line in removed}
        for rows in (
            collect_sorted_rows(
                remove_duplicate_lines(create_corpus_df(spark, texts), workspace)
            ),
            brute_force(texts),
        )
    )
    assert actual <= expected
    for scenario_id, pairs in enumerate(scenarios):
        scenario_expected = {
            position for position in expected if position[0] // 100 == scenario_id
        }
        assert len(scenario_expected) >= 0.8 * len(pairs)
        assert len(scenario_expected & actual) >= 0.9 * len(scenario_expected)


def test_sketch_files_are_deleted_after_last_use(spark, workspace, monkeypatch):
    original_save = ScratchWorkspace.save
    sketch_files = []
    sketch_file_counts = {}

    def spy_save(scratch, df, purpose):
        sketch_file_counts[purpose] = sum(file.exists() for file in sketch_files)
        saved_df = original_save(scratch, df, purpose)
        if "sketches" in saved_df.columns:
            sketch_files.append(Path(urlparse(saved_df.inputFiles()[0]).path))
        return saved_df

    monkeypatch.setattr(ScratchWorkspace, "save", spy_save)
    rng, config = Random(6), LineMatchConfig(bands=8)
    texts = assign_doc_ids(
        [
            line := generate_text(rng, 40),
            replace_random_words(rng, line, 1),
            generate_text(rng, 40),
        ]
    )
    assert collect_sorted_rows(
        remove_duplicate_lines(create_corpus_df(spark, texts), workspace, config)
    ) == brute_force(texts, config)
    assert [
        sketch_file_counts[purpose] for purpose in ("packets", "met_lines", "links")
    ] == [1, 0, 0]


def test_bands_are_stored_compactly_and_postings_are_deleted_before_text_comparison(
    spark, workspace, monkeypatch
):
    original_save = ScratchWorkspace.save
    posting_files = []
    posting_file_counts = []
    packet_bytes = []

    def spy_save(scratch, df, purpose):
        if purpose == "links":
            posting_file_counts.append(sum(file.exists() for file in posting_files))
        saved_df = original_save(scratch, df, purpose)
        if "posting" in saved_df.columns:
            posting_files.append(Path(urlparse(saved_df.inputFiles()[0]).path))
        if purpose == "packets":
            packet_bytes.extend(len(row.entries) for row in saved_df.collect())
        return saved_df

    monkeypatch.setattr(ScratchWorkspace, "save", spy_save)
    rng, config = Random(6), LineMatchConfig(bands=8)
    texts = assign_doc_ids(
        [
            line := generate_text(rng, 40),
            replace_random_words(rng, line, 1),
            generate_text(rng, 40),
        ]
    )
    assert collect_sorted_rows(
        remove_duplicate_lines(create_corpus_df(spark, texts), workspace, config)
    ) == brute_force(texts, config)
    assert posting_files and set(posting_file_counts) == {0}
    assert sum(packet_bytes) == len(texts) * (16 * config.blocks + 8 * config.bands)


def find_near_duplicate_pairs(lines: list[str]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(lines), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]


def test_clusters_lines_with_shared_prefix_without_materialising_all_pairs(
    spark, monkeypatch
):
    original_save = ScratchWorkspace.save
    saved_row_counts = []

    def spy_save(scratch, df, purpose):
        saved_df = original_save(scratch, df, purpose)
        saved_row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(ScratchWorkspace, "save", spy_save)
    rng, config = Random(7), LineMatchConfig()
    lines = sorted(
        {"as it is said " + "".join(rng.choices("abcdefgh", k=9)) for _ in range(100)}
    )
    texts_df = select_utf8_texts(create_corpus_df(spark, dict(enumerate(lines))))
    with ScratchWorkspace(spark) as scratch:
        occurrences_df = scratch.save(
            _fingerprint_lines(texts_df, config).select("doc_id", "line", "id"), "lines"
        )
        candidates_df = occurrences_df.selectExpr("id", "array(1L, 2L) AS keys")
        labels_df = _cluster_similar_lines(
            texts_df, occurrences_df, candidates_df, config, scratch
        )
        line_index_by_id = dict(collect_sorted_rows(occurrences_df, "id", "doc_id"))
        actual = [
            (line_index_by_id[line_id], line_index_by_id[component_id])
            for line_id, component_id in collect_sorted_rows(labels_df)
        ]

    expected = components(range(len(lines)), find_near_duplicate_pairs(lines))
    assert 10 < len(set(expected.values())) < len(lines) - 10
    assert components(range(len(lines)), actual) == expected
    assert max(saved_row_counts) <= 2 * len(lines)


def test_clusters_small_buckets_of_dissimilar_lines_without_materialising_all_pairs(
    spark, monkeypatch
):
    original_save = ScratchWorkspace.save
    saved_row_counts = []

    def spy_save(scratch, df, purpose):
        saved_df = original_save(scratch, df, purpose)
        saved_row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(ScratchWorkspace, "save", spy_save)
    rng, config = Random(11), LineMatchConfig()
    lines = sorted(
        {"as it is said " + "".join(rng.choices("abcdef", k=9)) for _ in range(90)}
    )
    texts_df = select_utf8_texts(create_corpus_df(spark, dict(enumerate(lines))))
    with ScratchWorkspace(spark) as scratch:
        occurrences_df = scratch.save(
            _fingerprint_lines(texts_df, config).select("doc_id", "line", "id"), "lines"
        )
        candidates_df = occurrences_df.selectExpr("id", "array(doc_id div 30) AS keys")
        labels_df = _cluster_similar_lines(
            texts_df, occurrences_df, candidates_df, config, scratch
        )
        line_index_by_id = dict(collect_sorted_rows(occurrences_df, "id", "doc_id"))
        actual = [
            (line_index_by_id[line_id], line_index_by_id[component_id])
            for line_id, component_id in collect_sorted_rows(labels_df)
        ]

    expected = components(
        range(len(lines)),
        [(a, b) for a, b in find_near_duplicate_pairs(lines) if a // 30 == b // 30],
    )
    assert 10 < len(set(expected.values())) < len(lines) - 10
    assert components(range(len(lines)), actual) == expected
    assert max(saved_row_counts) <= len(lines)


def test_clusters_match_brute_force_across_bucket_sizes(spark, workspace):
    rng = Random(12)
    lines = ["".join(rng.choices("aé", k=rng.randint(5, 14))) for _ in range(300)]
    ids = [rng.randrange(-(2**63), 2**63) for _ in lines]
    buckets = [
        set(rng.sample(ids, size))
        for size in [1, *[2] * 200, *[3] * 60, *[7] * 10, 32, 33, 40]
    ]
    keys = {
        line_id: [key for key, bucket in enumerate(buckets) if line_id in bucket]
        for line_id in ids
    }
    rows = [
        (line_id, line, len(line), rng.randint(1, 3))
        for line_id, line in zip(ids, lines, strict=True)
    ]
    texts_df = workspace.save(
        spark.createDataFrame(rows, "id long, value string, length int, copies long"),
        "texts",
    )
    keys_df = spark.createDataFrame(keys.items(), "id long, keys array<long>")

    actual = collect_sorted_rows(
        cluster_by_edit_distance(texts_df, keys_df, LineMatchConfig(), workspace)
    )
    expected = [
        (ids[a], ids[b])
        for a, b in find_near_duplicate_pairs(lines)
        if {*keys[ids[a]]} & {*keys[ids[b]]}
    ]
    assert 20 < len(expected) < len(lines) / 2
    assert components(ids, actual) == components(ids, expected)


def test_tiling_overlapping_large_buckets_preserves_components(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("dnsferry.llm.crowds._TEXTS_PER_TILE", 8)
    rng = Random(8)
    lines = ["".join(rng.choices("abé", k=rng.randint(6, 11))) for _ in range(200)]
    keys = [rng.sample(range(-3, 4), rng.randint(1, 4)) for _ in lines]
    bucket_sizes = Counter(sum(keys, []))
    component_ids = range(180)
    members = [
        (key, bucket_sizes[key], i, i % len(component_ids))
        for i, line_keys in enumerate(keys)
        for key in line_keys
    ]
    buckets_df = spark.createDataFrame(
        members, "key long, size long, id long, component long"
    )
    texts_df = spark.createDataFrame(enumerate(lines), "id long, value string")

    actual = collect_sorted_rows(
        find_large_bucket_edges(
            buckets_df, texts_df, LineMatchConfig().edit_limit, workspace
        )
    )
    expected = [
        (a % len(component_ids), b % len(component_ids))
        for a, b in find_near_duplicate_pairs(lines)
        if {*keys[a]} & {*keys[b]}
    ]
    assert len(expected) > 20
    assert components(component_ids, actual) == components(component_ids, expected)


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-9, 9)))
def test_argsort_hashes_orders_keys_differing_only_in_low_bits(keys):
    keys = np.array(keys, np.int64)
    assert argsort_hashes(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            *[
                st.lists(st.sampled_from(["a", "b", "😀", "ab" * 12]), max_size=9).map(
                    "".join
                )
            ]
            * 2
        )
    )
)
def test_within_edits_is_exact(pairs):
    left_texts = [left for left, _ in pairs]
    right_texts = [right for _, right in pairs]
    distances = np.array([edit_distance(*pair) for pair in pairs])
    assert within_edits(left_texts, right_texts, distances).all()
    assert not within_edits(left_texts, right_texts, distances - 1).any()


def test_within_edits_is_exact_for_long_dissimilar_texts():
    rng = Random(9)
    texts = ["".join(rng.choices("ab😀\0", k=rng.randrange(260))) for _ in range(80)]
    left_texts = texts[:40] + texts
    right_texts = texts[40:] + [text[len(text) // 3 :] + text[:20] for text in texts]
    distances = np.array(
        [edit_distance(*pair) for pair in zip(left_texts, right_texts, strict=True)]
    )
    assert within_edits(left_texts, right_texts, distances).all()
    assert not within_edits(left_texts, right_texts, distances - 1).any()


@pytest.mark.parametrize(
    "alphabet", ["\0", "ab😀\0", "".join(map(chr, range(0x4E00, 0x5000)))], ids=len
)
def test_within_edits_is_exact_for_many_pairs_at_every_threshold(alphabet):
    rng = Random(10)
    texts = [
        "",
        *("".join(rng.choices(alphabet, k=rng.randrange(480))) for _ in range(15)),
    ]
    texts += [text[len(text) // 3 :] + text[:20] for text in texts]
    pairs = [
        (0, 0),
        *((i, i + 1) for i in range(8)),
        *((i, i + 16) for i in range(8, 16)),
    ]
    distances = np.array(
        [edit_distance(texts[left], texts[right]) for left, right in pairs]
    )
    pair_indices, max_edits = np.indices((len(pairs), 480)).reshape(2, -1)
    actual = EncodedTexts(texts).within_edits(
        *np.array(pairs)[pair_indices].T, max_edits
    )
    assert actual.tolist() == (distances[pair_indices] <= max_edits).tolist()


def test_rejects_unrelated_lines_without_scanning_every_diagonal(monkeypatch):
    rng = Random(2)
    diagonal_counts = []
    original_matching = edit_limits._matching
    monkeypatch.setattr(
        edit_limits,
        "_matching",
        lambda *args: diagonal_counts.append(len(args[1])) or original_matching(*args),
    )
    left, right = (generate_text(rng, 600)[:1500] for _ in range(2))
    assert not within_edits([left], [right], np.array([300])).any()
    assert 0 < sum(diagonal_counts) < 300**2 / 20


def test_accepts_near_duplicates_without_computing_edit_distance_matrix(monkeypatch):
    monkeypatch.setattr(
        edit_limits, "_within_band", lambda *_: pytest.fail("an edit table was filled")
    )
    rng = Random(13)
    line = generate_text(rng, 200)
    near_duplicates = [
        replace_random_words(rng, line, 5),
        generate_text(rng, 12) + line,
        line[:300] + line[400:],
        line[:-90],
    ]
    texts = EncodedTexts([line, *near_duplicates])
    duplicate_indices = np.arange(1, len(near_duplicates) + 1)
    assert texts.within_edits(
        np.zeros_like(duplicate_indices),
        duplicate_indices,
        np.full(len(near_duplicates), len(line) // 5),
    ).all()


def test_within_edits_distinguishes_characters_with_same_low_byte():
    line = generate_text(Random(14), 60)[:200]
    texts = EncodedTexts([line, "".join(chr(ord(char) + 256) for char in line)])
    max_edits = np.arange(400)
    actual = texts.within_edits(
        np.zeros_like(max_edits), np.ones_like(max_edits), max_edits
    )
    assert actual.tolist() == (max_edits >= len(line)).tolist()


def test_simhash_is_bitwise_majority_of_distinct_word_hashes():
    line = " ".join(f"w{i % 601}" for i in range(900))
    words = to_text_block(pa.array([line])).words(ALPHANUMERIC)
    hashes = mix64(np.unique(words.hashes >> 32) + (1 << 32))
    majority_bits = [
        2 * (hashes >> 8 * byte + shift & 1).sum() > 601
        for shift in range(8)
        for byte in range(8)
    ]
    assert (
        simhash_bits([line], LineMatchConfig(min_voters=601))[0, :64].tolist()
        == majority_bits
    )

    sampled_hashes = [
        hashes[
            is_in_simhash_block(
                shift // 4, np.unique(words.hashes >> 32).view(np.int64)
            )
        ]
        for shift in range(8)
    ]
    majority_bits = [
        (sample >> 8 * byte + shift & 1).mean() > 0.5
        for shift, sample in enumerate(sampled_hashes)
        for byte in range(8)
    ]
    assert simhash_bits([line], LineMatchConfig())[0, :64].tolist() == majority_bits


@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=2, max_size=2),
    st.sampled_from([0, 7, 70]),
)
def test_any_word_pair_is_excluded_from_at_least_one_of_seven_blocks(
    word_hashes, first_block
):
    in_block = np.array(
        [
            is_in_simhash_block(first_block + block, np.array(word_hashes))
            for block in range(7)
        ]
    )
    assert in_block.sum(axis=0).tolist() == [4, 4]
    assert not in_block.any(axis=1).all()


@pytest.mark.parametrize(("words", "least_share"), [(15, 0.9), (25, 0.99), (60, 0.99)])
def test_default_block_keys_match_most_near_duplicates_and_no_unrelated_lines(
    words, least_share
):
    rng, config = Random(4), LineMatchConfig()
    lines = [generate_text(rng, words) for _ in range(500)]
    keys = [
        config.block_keys(
            config.simhashes(to_text_block(pa.array(batch)).words(ALPHANUMERIC))
        )
        for batch in (lines, [replace_random_words(rng, line, 1) for line in lines])
    ]
    assert (keys[0] == keys[1]).any(axis=1).mean() > least_share
    assert len(np.unique(keys[0])) == keys[0].size
