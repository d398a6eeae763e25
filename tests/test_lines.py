"""Test decoding of receiver output. All input lines, including the malformed ones, are synthetic."""

import pytest

from stationflow import schemas
from stationflow.sources.inputs import read_receiver_lines
from tests.support import arrivals, column, configured, collect_records, table

VALID_LINE = '{"time":"2024-01-02T11:50:00","model":"M","id":101}'


def with_fields(fields: str) -> str:
    return f"{VALID_LINE[:-1]},{fields}}}"


def captured(spark, lines):
    return table(
        spark, schemas.RECEIVER_LINES, arrivals([{"line": line} for line in lines])
    )


def receivers(spark, time_zone=None):
    return table(spark, schemas.RECEIVERS, [{"receiver_id": 1, "time_zone": time_zone}])


def test_text_captures_get_receiver_id_and_deterministic_sequence_numbers(
    spark, tmp_path
):
    for receiver_id in (4, 5):
        (tmp_path / f"receiver_id={receiver_id}").mkdir()
        (tmp_path / f"receiver_id={receiver_id}" / "capture.log").write_text(
            f"Found dongle 0\n{VALID_LINE}\n"
        )
    first, second = (
        collect_records(
            read_receiver_lines(spark, str(tmp_path), "text"), "receiver_id", "line"
        )
        for _ in range(2)
    )
    assert first == second
    assert [(row["receiver_id"], row["line"]) for row in first[1::2]] == [
        (4, VALID_LINE),
        (5, VALID_LINE),
    ]
    assert [row["seq"] for row in first] == [1, 2, 1, 2]


def test_preserves_duplicate_lines_and_order_across_input_splits(spark, tmp_path):
    lines = [str(n // 3) * (n % 5) for n in range(3000)]
    (tmp_path / "receiver_id=4").mkdir()
    for filename, file_lines in (("b.log", lines[2000:]), ("a.log", lines[:2000])):
        (tmp_path / "receiver_id=4" / filename).write_text(
            "".join(f"{line}\n" for line in file_lines)
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = collect_records(
            read_receiver_lines(spark, str(tmp_path), "text"), "seq"
        )
    assert [(row["seq"], row["line"]) for row in actual] == list(enumerate(lines, 1))


def test_sequence_continues_without_old_captures_and_modified_capture_is_rejected(
    spark, warehouse, tmp_path
):
    def ingest_capture(folder: str, filename: str, text: str) -> list[int]:
        (tmp_path / folder / "receiver_id=4").mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / "receiver_id=4" / filename).write_text(text)
        return column(
            read_receiver_lines(
                spark, str(tmp_path / folder), "text", warehouse.capture_files
            ),
            "seq",
        )

    assert ingest_capture("monday", "1.log", "x\nx\n") == [1, 2]
    assert (
        ingest_capture("tuesday", "2.log", "x\n")
        == ingest_capture("tuesday", "2.log", "x\n")
        == [3]
    )
    with pytest.raises(ValueError, match="2.log of receiver 4 has changed"):
        ingest_capture("tuesday", "2.log", "x\ny\n")
