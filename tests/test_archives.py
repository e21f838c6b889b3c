"""Tests for archive ingestion, validated against a pure-Python reference reader."""

import csv
import hashlib
import io
import itertools
import random
import re
import zipfile
import zlib
from collections import Counter
from dataclasses import replace

import pytest

from mastline.audits import files
from mastline.audits import queries as audits
from mastline.sources import archives, delimited, specs, unzip
from tests import made_up
from tests.compare import assert_same_rows
from tests.plain_archives import get_accepted_archives, data_member, decode_archives


def create_source_archives_df(spark, *rows):
    return spark.createDataFrame(made_up.table("source_archives", rows))


def test_archive_members_lists_members_and_extracts_data_file(
    spark, data_dir, tmp_path
):
    expected_members, expected_files = [], {}
    for file in decode_archives(data_dir):
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(file.archive["content"]))
            contents = [
                (info.filename, zip_file.read(info)) for info in zip_file.infolist()
            ]
        except (zipfile.BadZipFile, zlib.error):
            continue
        data_index = file.source and data_member(file.source.name, zip_file.namelist())
        for index, (name, content) in enumerate(contents):
            digest = hashlib.sha256(content).hexdigest()
            expected_members.append(
                (file.id, index + 1, name, len(content), digest, index == data_index)
            )
            if index == data_index:
                expected_files[f"archive_id={file.id}"] = content

    output_dir = tmp_path / "extraídos 1"
    assert_same_rows(
        audits.archive_members(spark, data_dir, str(output_dir)), expected_members
    )
    assert {
        path.parent.name: path.read_bytes() for path in output_dir.glob("*/*")
    } == expected_files


def test_extraction_prevents_path_traversal(spark, tmp_path):
    malicious = made_up.archive(1, specs.STATIONS, "") | {
        "content": made_up.make_zip({"../../out.csv": "a"})
    }
    archives.list_members(
        create_source_archives_df(spark, malicious), str(tmp_path / "in")
    ).collect()
    assert [
        path.relative_to(tmp_path).as_posix() for path in tmp_path.rglob("*.csv")
    ] == ["in/archive_id=1/out.csv"]


def test_data_member_returns_first_match():
    assert specs.STATIONS.data_member(["leia.txt", "B.CSV", "a.csv"]) == 1
    assert specs.STATIONS.data_member(["a.csv.txt"]) is None
    assert specs.AREA_CODES.data_member(["a.csv", "x/codigos_nacionais_pgcn.csv"]) == 1
    assert (
        specs.MUNICIPALITIES.data_member([specs.MUNICIPALITIES.member.lower()]) is None
    )


def test_header_mapping(spark, data_dir):
    expected = [
        (file.id, position, header, name)
        for file in get_accepted_archives(data_dir)
        for position, (header, name) in enumerate(
            zip(file.header, file.columns), start=1
        )
    ]
    assert_same_rows(audits.header_mapping(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    expected = []
    for source in specs.SOURCES:
        for before, after in itertools.pairwise(
            get_accepted_archives(data_dir, [source])
        ):
            old, new = (
                {name: pos for pos, name in enumerate(file.columns, start=1)}
                for file in (before, after)
            )
            for name in old | new:
                if old.get(name) != new.get(name):
                    change = (
                        "added"
                        if name not in old
                        else "removed" if name not in new else "moved"
                    )
                    expected.append(
                        (
                            source.name,
                            after.id,
                            before.id,
                            name,
                            change,
                            old.get(name),
                            new.get(name),
                        )
                    )
    assert_same_rows(audits.schema_drift(spark, data_dir), expected)


def test_null_token_report(spark, data_dir):
    matches = Counter(
        (file.source.name, name, value, file.id)
        for file in get_accepted_archives(data_dir, specs.CSV_SOURCES)
        for name in file.columns
        for value in file.values(name)
        if value in file.source.null_tokens
    )
    archive_counts = Counter(match[:3] for match in matches)
    field_counts = Counter(match[:3] for match in matches.elements())
    expected = [
        (*key, field_counts[key], count) for key, count in archive_counts.items()
    ]
    assert_same_rows(audits.null_token_report(spark, data_dir), expected)


def test_inferred_types(spark, data_dir):
    validators = {
        "bigint": lambda text: re.fullmatch("-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": lambda text: re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        ),
        "string": lambda text: True,
    }
    expected = []
    for file in get_accepted_archives(data_dir, specs.FACT_SOURCES):
        for name in file.columns:
            values, limit = file.values(name), file.source.inference_sample
            sample, rest = (
                [v for v in part if v not in file.source.null_tokens]
                for part in (values[:limit], values[limit:])
            )
            dtype = (
                next(
                    dtype
                    for dtype, check in validators.items()
                    if all(map(check, sample))
                )
                if sample
                else "string"
            )
            expected.append(
                (
                    file.id,
                    name,
                    dtype,
                    len(sample),
                    sum(not validators[dtype](value) for value in rest),
                )
            )
    assert_same_rows(audits.csv_infer_schema(spark, data_dir), expected)


def test_inference_sample_is_independent_of_block_boundaries(spark):
    sample = [["007", "1e3", "", 2**63, " 1"]] * 50
    rest = [
        ["1.5", "x", "1", 1, "x"],
        [2**63, "NÃO IDENTIFICADA", "2", "1,5", ""],
        ["-3", "-.5", "", "", ""],
    ]
    text = made_up.make_csv_text([list("abcde"), *sample, *rest])
    blocks_df = archives.unpack(
        create_source_archives_df(spark, made_up.archive(1, specs.INDICATORS, text)),
        block_bytes=100,
    ).repartition(5)
    result_df = files.infer_column_types(
        blocks_df, [replace(specs.INDICATORS, inference_sample=50)]
    )
    assert_same_rows(
        result_df.drop("archive_id"),
        [
            ("a", "bigint", 50, 2),
            ("b", "double", 50, 1),
            ("c", "string", 0, 0),
            ("d", "double", 50, 1),
            ("e", "string", 50, 0),
        ],
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 10_000])
def test_parser_matches_csv_module_for_any_block_size(block_bytes):
    rng = random.Random(block_bytes)
    tokens = [
        *'"";;\n\ra \\\x85\0',
        '""',
        "\r\n",
        "ção",
        "\N{GRINNING FACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(tokens, k=rng.randrange(40)))
        records = list(
            filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
        )
        names = [f"c{i}" for i in range(max(map(len, records), default=1))]
        _, blocks = delimited.read_blocks(
            io.BytesIO(f"h\n{text}".encode()), block_bytes
        )
        parsed = [
            list(row.values())
            for block in blocks
            for row in delimited.parse(block, names).to_pylist()
        ]
        assert parsed == [
            record + [""] * (len(names) - len(record)) for record in records
        ], repr(text)


def test_unpack_splits_large_member_into_bounded_blocks(spark):
    text = made_up.make_csv_text(
        [made_up.STATION_HEADER, *([n, 'a\n"b"', n, "4G"] for n in range(20_000))]
    )
    blocks_df = archives.unpack(
        create_source_archives_df(spark, made_up.archive(1, specs.STATIONS, text)),
        block_bytes=10_000,
    )
    block_count, max_block_bytes = blocks_df.selectExpr(
        "count(text)", "max(octet_length(text))"
    ).first()
    assert block_count > 40 and max_block_bytes < 10_100
    stations_df = archives.table_rows(blocks_df.repartition(8), specs.STATIONS)
    actual = stations_df.selectExpr(
        "count(DISTINCT numero_estacao)", "collect_set(empresa_estacao)"
    ).first()
    assert actual == (20_000, ['a\n"b"'])


@pytest.mark.parametrize("lines", [1, 300_000])
def test_unclosed_quote_is_accepted_regardless_of_file_size(lines):
    text = 'h\ngood\n"' + ("x" * 999 + "\n") * lines
    blocks = list(
        unzip.text_blocks(
            made_up.archive(1, specs.STATIONS, text),
            specs.STATIONS,
            archives.BLOCK_BYTES,
        )
    )
    assert not any("problem" in block for block in blocks)
    assert (
        sum(delimited.parse(block["text"], ["h"]).num_rows for block in blocks[1:]) == 2
    )


def test_oversized_record_raises_error_identifying_archive(monkeypatch):
    monkeypatch.setattr(delimited, "LONGEST_RECORD_BYTES", 1_000)
    archive = made_up.archive(7, specs.STATIONS, 'h\n"' + "x\n" * 10_000, "north.zip")
    with pytest.raises(delimited.RecordTooLong, match=r"archive 7 \(north.zip\)"):
        list(unzip.text_blocks(archive, specs.STATIONS, 100))


@pytest.mark.parametrize("lines", [1, 100_000])
def test_checksum_error_takes_precedence_over_header_error_regardless_of_file_size(
    lines,
):
    content = made_up.with_bad_checksum(
        made_up.make_zip({"a.csv": b"\xff\n" + b"1\n" * lines}), "a.csv"
    )
    (result,) = unzip.text_blocks({"content": content}, specs.STATIONS, 100)
    assert result["problem"] == "unreadable"


def test_corrupt_non_data_member_gets_null_digest_without_rejecting_archive(
    spark, tmp_path
):
    content = made_up.with_bad_checksum(
        made_up.make_zip({"readme.txt": "decoy", "data.csv": "a\n1\n"}), "readme.txt"
    )
    archives_df = create_source_archives_df(
        spark, made_up.archive(1, specs.STATIONS, "") | {"content": content}
    )
    assert archives.validate_archives(archives_df).first().status == "accepted"
    assert_same_rows(
        archives.list_members(archives_df, str(tmp_path)),
        [
            (1, 1, "readme.txt", 5, None, False),
            (1, 2, "data.csv", 4, hashlib.sha256(b"a\n1\n").hexdigest(), True),
        ],
    )
    assert (tmp_path / "archive_id=1" / "data.csv").read_text() == "a\n1\n"


def test_validation_shuffles_only_trailing_blocks_of_large_archives(spark, monkeypatch):
    # Both the valid and the malformed records are synthetic.
    header = "Número Estação;Extra\n"
    record = f"{'x' * 997};y\n"
    malformed_record = "1;2;3\n"
    bodies = [
        record * 3,
        malformed_record,
        record * 6000,
        record * 6000 + malformed_record,
    ]
    archive_rows = [
        made_up.archive(i, specs.STATIONS, header + body)
        for i, body in enumerate(bodies)
    ]
    original_inspect = archives.inspect
    shuffled_blocks = []

    def spy_inspect(blocks_df):
        shuffled_blocks.extend(
            blocks_df.filter("text IS NOT NULL").select("archive_id", "block").collect()
        )
        return original_inspect(blocks_df)

    monkeypatch.setattr(archives, "inspect", spy_inspect)
    result_df = archives.validate_archives(
        spark.createDataFrame(made_up.table("source_archives", archive_rows))
    )
    expected = [
        (0, "accepted", 3),
        (1, "malformed", None),
        (2, "accepted", 6000),
        (3, "malformed", None),
    ]
    assert_same_rows(result_df.select("archive_id", "status", "record_count"), expected)
    assert sorted(shuffled_blocks) == [(2, 5), (2, 6), (3, 5), (3, 6)]
