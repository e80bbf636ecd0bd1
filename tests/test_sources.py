"""Tests for reading DNS logs and the identity, tenant map and exclusion CSV files."""

from __future__ import annotations

import bz2
import gzip
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dnsferry.operators.routing import drop_excluded_orgs
from dnsferry.sources import directory, logs
from tests.support import (
    timestamp_at,
    make_dataframe,
    make_log_line,
    collect_sorted_rows,
    settings,
)


def test_parquet_logs_accept_alternative_column_names_and_types(spark, tmp_path):
    naive_timestamp = pa.array(
        [timestamp_at(hours=5).replace(tzinfo=None)], pa.timestamp("us")
    )
    event = {"timestamp": naive_timestamp, "handling": ["normal"], "qname": ["a.test"]}
    event["categories"] = pa.array([[1]], pa.list_(pa.int32()))
    for filename, origin_ids in {
        "narrow": pa.array([7], pa.int32()),
        "text": pa.array(["007"]),
    }.items():
        pq.write_table(
            pa.table({**event, "origin_id": origin_ids}), tmp_path / filename
        )
        lookups = logs.read_parquet_logs(spark, str(tmp_path / filename))
        assert collect_sorted_rows(lookups) == [
            (timestamp_at(hours=5), "normal", [1], "a.test", 7)
        ]


def test_parquet_logs_missing_required_columns_are_rejected(spark, tmp_path):
    pq.write_table(
        pa.table({"handling": ["normal"], "origin_id": [1]}), tmp_path / "logs"
    )
    with pytest.raises(logs.MissingColumnError, match="ts, categories, qname"):
        logs.read_parquet_logs(spark, str(tmp_path / "logs"))


def test_reads_plain_and_compressed_text_logs(spark, tmp_path):
    log_dir = tmp_path / "logs"
    make_dataframe(spark, "dns_log_lines", [("snappy", timestamp_at())]).select(
        "line"
    ).write.text(str(log_dir), compression="snappy")
    (log_dir / "a.log").write_bytes(b"plain\n\nwith\rreturn")
    (log_dir / "b.log.gz").write_bytes(gzip.compress(b"gzip\n"))
    (log_dir / "c.log.bz2").write_bytes(bz2.compress(b"bzip2\n"))
    actual_lines = [
        line
        for (line,) in collect_sorted_rows(logs.read_log_lines(spark, str(log_dir)))
    ]
    assert actual_lines == ["", "bzip2", "gzip", "plain", "snappy", "with\rreturn"]


def test_log_lines_split_on_every_space_and_preserve_raw_strings(spark):
    lines = [
        make_log_line("@1", '"a', "007", 'b"', "0010") + " extra",
        make_log_line("@2", "", "-", "", "-"),
        "@3 short",
    ]
    parsed_df = logs.split_log_lines(
        make_dataframe(
            spark, "dns_log_lines", [(line, timestamp_at()) for line in lines]
        )
    )
    assert collect_sorted_rows(parsed_df, *logs.TEXT_FIELDS) == [
        ("@1", '"a', 7, 'b"', "0010"),
        ("@2", None, None, None, "-"),
        ("@3", None, None, None, None),
    ]


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = Random(5)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices('a ",\\\r\n\t#\0\ufeff😀', k=rng.randint(1, 4)))
            for _ in range(500)
        ),
    ]
    identities = make_dataframe(
        spark,
        "identities",
        [(text, str(i), text, text) for i, text in enumerate(texts)],
    )
    path = directory.write_csv(
        identities, str(tmp_path / "export"), directory.IDENTITY_HEADERS
    )
    assert collect_sorted_rows(
        directory.read_identities(spark, path, multiline=True)
    ) == collect_sorted_rows(identities)

    directory.write_csv(
        identities,
        str(tmp_path / directory.EXCLUSION_FILE),
        directory.EXCLUSION_HEADERS,
    )
    assert collect_sorted_rows(
        directory.read_exclusions(spark, path)
    ) == collect_sorted_rows(identities.select("org_id").dropna())


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b'label,note,originTypeId,originId,orgId\r\n" a, ""b"" ",x,,07,1\r\n'
    )
    assert collect_sorted_rows(
        directory.read_identities(spark, str(tmp_path / "export.csv"))
    ) == [("1", "07", ' a, "b" ', None)]


def test_malformed_csv_lines_do_not_affect_other_rows(spark, tmp_path):
    # Synthetic lines, some intentionally malformed.
    lines = [
        '1,1,"open, ""quote""',
        '2,"2"',
        "3,3,c,9,x",
        '4,4,"",',
        '5,5,a"b\\, 9',
        '6,6,"a"b,"9',
        '7,7,"\0😀#",9',
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(["orgId,originId,label,originTypeId", *lines])
    )
    assert collect_sorted_rows(
        directory.read_identities_permissive(spark, str(tmp_path / "export.csv"))
    ) == [
        ("1", "1", 'open, "quote"', None, "open_quote"),
        ("2", "2", None, None, "short"),
        ("3", "3", "c", "9", "long"),
        ("4", "4", None, None, None),
        ("5", "5", 'a"b\\', " 9", None),
        ("6", "6", "ab", "9", "open_quote"),
        ("7", "7", "\0😀#", "9", None),
    ]


def test_unclosed_quote_causes_no_silent_data_loss_and_csv_is_splittable(
    spark, tmp_path
):
    lines = [
        '10,0,"stray,9',
        *(f"10,{origin_id},laptop,9" for origin_id in range(1, 1000)),
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(["orgId,originId,label,originTypeId", *lines])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        identities = directory.read_identities(spark, str(tmp_path / "export.csv"))
        partition_ids = collect_sorted_rows(identities.select(F.spark_partition_id()))
    assert len(partition_ids) == 1000
    assert len(set(partition_ids)) > 3
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        directory.read_identities(
            spark, str(tmp_path / "export.csv"), multiline=True
        ).select("org_id").collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text(
        "orgId,originId,label,originTypeId\n10,1,laptop,9\n"
    )
    (tmp_path / "b.csv").write_text(
        "originId,orgId,label,originTypeId\n2,20,office,1\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        directory.read_identities(spark, str(tmp_path), multiline).collect()


def test_tenant_map_preserves_line_order(spark, site):
    tenant_map = directory.read_tenant_map(spark, str(site.tenants))
    assert collect_sorted_rows(tenant_map) == [
        (2, "10", "acme", "east"),
        (3, "20", "zenith", "west"),
    ]


def test_multi_file_tenant_map_is_rejected(spark, site):
    (site.folder / "tenants-2.csv").write_text(site.tenants.read_text())
    with pytest.raises(ValueError, match="one file"):
        directory.read_tenant_map(spark, str(site.folder / "tenants*.csv"))


@pytest.mark.parametrize(
    ("exclusion_list", "orgs"),
    [
        ("why,org_id\nleft,20\n", ["10"]),
        ("org_id\n", ["10", "20"]),
        ("organisation\n20\n", ["10", "10", "20"]),
        ("", ["10", "10", "20"]),
        (None, ["10", "10", "20"]),
    ],
)
def test_identities_are_filtered_and_deduplicated_only_with_valid_exclusion_list(
    spark, site, exclusion_list, orgs
):
    site.identities.write_text(site.identities.read_text() + "10,1,laptop,9\n")
    if exclusion_list is not None:
        (site.folder / directory.EXCLUSION_FILE).write_text(exclusion_list)
    path = str(site.identities)
    filtered_df = drop_excluded_orgs(
        directory.read_identities(spark, path), directory.read_exclusions(spark, path)
    )
    assert [org for (org,) in collect_sorted_rows(filtered_df, "org_id")] == orgs


def test_origin_label_flag_is_false_when_path_is_unreachable(spark):
    assert not directory.has_origin_label_flag(
        spark, "nosuchscheme://bucket/tenants.csv"
    )
