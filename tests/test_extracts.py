from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import make_event, rows, table
from wardmill.plans.source_layer import load_source_layer
from wardmill.sources.extracts import READ_OPTIONS, read_extract, write_extract
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import DISCHARGE_TYPES, MEDICAL_EVENTS

# Synthetic strings that delimited formats tend to corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "007",
    "a,b",
    'a"b',
    '"',
    '""',
    "a\\",
    '\\"',
    "\\N",
    "NULL",
    "#x",
    "\ufeffa",
]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "\r", "\n", "\t", "a\x00b", "Жé😀"]

HEADER = "discharge_type_id,discharge_type_code,discharge_type_desc,is_active\n"


@pytest.mark.parametrize("file_format", READ_OPTIONS)
def test_round_trip_preserves_all_values(spark, tmp_path, file_format):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    records = [
        make_event(
            2**62 + index,
            1,
            date(1900, 1, 1),
            None,
            "-0.10",
            department=text,
            updated_at=timestamp,
        )
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    original_df = table(spark, MEDICAL_EVENTS, records)
    path = str(tmp_path / "extract")
    write_extract(original_df, path, file_format)
    assert rows(read_extract(spark, MEDICAL_EVENTS, path, file_format)) == rows(
        original_df
    )


def test_reads_crlf_line_endings(spark, tmp_path):
    (tmp_path / "discharge_types.csv").write_text(
        HEADER + '1,"",Home,\n', newline="\r\n"
    )
    assert rows(Sources.in_folder(spark, str(tmp_path), "csv").discharge_types) == [
        (1, "", "Home", None)
    ]


@pytest.mark.parametrize(
    "content",
    [
        HEADER + "1,HOME,Home,true\n2,SHORT\n",
        HEADER + "1,HOME,Home,true,surplus\n",
        HEADER + "1,HOME,Home,perhaps\n",
        HEADER + '1,HOME,"Ho"me",true\n',
        "discharge_type_id,discharge_type_desc,discharge_type_code,is_active\n1,Home,HOME,true\n",
    ],
    ids=[
        "too few fields",
        "too many fields",
        "wrong type",
        "stray quote",
        "swapped header",
    ],
)
def test_malformed_csv_fails_load(spark, warehouse, tmp_path, content):
    (tmp_path / "discharge_types.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_source_layer(
            Sources.in_folder(spark, str(tmp_path), "csv"), warehouse, [DISCHARGE_TYPES]
        )
    assert warehouse.read(DISCHARGE_TYPES).isEmpty()
