from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from dnsferry.llm.buckets import LARGE_BUCKET_SIZE, find_shared_buckets
from tests.support import collect_sorted_rows


def test_buckets_are_complete_at_any_size_and_identical_small_buckets_share_an_id(
    spark, workspace
):
    sizes = [
        1,
        2,
        3,
        LARGE_BUCKET_SIZE - 1,
        LARGE_BUCKET_SIZE,
        LARGE_BUCKET_SIZE + 1,
        20 * LARGE_BUCKET_SIZE,
    ]
    grouped_keys = np.repeat(np.arange(len(sizes)), sizes)
    indices = np.arange(len(grouped_keys))
    random_keys = np.random.default_rng(0).integers(0, 400, len(indices))
    keys = np.stack(
        [grouped_keys, 2**32 - 1 - grouped_keys, random_keys, indices], axis=1
    ).tolist()
    row_ids = (indices // 250 << 33 | indices % 250 | indices % 2 << 31).tolist()

    def extract_band_keys(batch, bands):
        flat_keys = batch["keys"].flatten().to_numpy().astype(np.uint32)
        return batch["number"].to_numpy(), flat_keys.reshape(-1, len(bands))

    df = spark.createDataFrame(
        list(zip(row_ids, keys)), "number long, keys array<long>"
    ).coalesce(2)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for bucket, row_id in collect_sorted_rows(
        find_shared_buckets(df, extract_band_keys, range(4), len(row_ids), workspace)
    ):
        actual[bucket].append(row_id)
    for row_id, row_keys in zip(row_ids, keys):
        for band_and_key in enumerate(row_keys):
            expected[band_and_key].append(row_id)
    shared_band_counts = Counter(
        tuple(members)
        for members in expected.values()
        if 1 < len(members) < LARGE_BUCKET_SIZE
    )
    small_buckets = [
        members * band_count for members, band_count in shared_band_counts.items()
    ]
    large_buckets = [
        members for members in expected.values() if len(members) >= LARGE_BUCKET_SIZE
    ]
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, [*small_buckets, *large_buckets])
    )
