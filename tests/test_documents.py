"""Tests for decoding CSV and JSON documents. All malformed documents are synthetic."""

import json

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators import deliveries
from panelcast.scoring import requests
from panelcast.sources.csv_text import decode_csv
from panelcast.sources.tables import STREAM_SCHEMAS, create_small_dataframe
from tests import by_hand
from tests.by_hand import AMOUNT_COL
from tests.support import assert_same_rows, collect_rows

BOM = "\N{BYTE ORDER MARK}"
CSV_FRAGMENTS = [
    "a",
    "NA",
    " ",
    ",",
    ",",
    '"',
    '""',
    '"x,y"',
    '"x\ny"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    BOM,
]
csv_texts = st.tuples(
    st.sampled_from(["", "a,b,c\n", f'{BOM}"a",b\r\n']),
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=10).map("".join),
).map("".join)


def create_files_df(spark, contents):
    rows = [
        (file_id, "folder", f"{file_id}.csv", content)
        for file_id, content in enumerate(contents)
    ]
    schema = "file_id bigint, folder string, file_name string, content string"
    return deliveries.decode_csv_files(create_small_dataframe(spark, rows, schema))


@given(st.lists(csv_texts, min_size=200, max_size=250))
@example(
    [
        None,
        "",
        BOM,
        "\n\n",
        'a\n""\n',
        'a\n"b""',
        "a,b\n1\n\n \n",
        "a\n1,\n",
        'a\n1"2\n',
        "a\r",
    ]
)
def test_csv_cells_match_reference_parser(spark, contents):
    documents = {
        file_id: parsed
        for file_id, text in enumerate(contents)
        if (parsed := by_hand.parse_csv_document(text))
    }
    expected = [
        (file_id, record_no, column_no, name.strip(), value)
        for file_id, (header, records) in documents.items()
        for record_no, record in enumerate(records, 1)
        for column_no, (name, value) in enumerate(zip(header, record), 1)
    ]
    decoded_df = create_files_df(spark, contents)
    assert_same_rows(
        decoded_df.filter("role = 'side'").select("file_id"), zip(documents)
    )
    assert_same_rows(deliveries.cells(decoded_df), expected)


def test_decodes_multi_megabyte_csv_without_truncation(spark):
    long_field = 'a ""quote"",\n' * 100_000
    text = f'a,b\n"{long_field}",1\n' + '"x",2\r\n' * 200_000
    decoded_df = decode_csv(
        create_small_dataframe(spark, [(text,)], "text string"), F.col("text")
    )
    sizes_df = decoded_df.select(F.size("records"), F.length(F.col("records")[0][0]))
    assert collect_rows(sizes_df) == [(200_001, len(long_field.replace('""', '"')))]


def test_column_types_are_inferred_from_all_values(spark):
    content = (
        f"whole,huge,real,month,blank\n 1 ,1,1,202205,\nNA,{2**63},2.5,2022-05,null\n"
    )
    column_types_df = deliveries.infer_column_types(
        create_files_df(spark, [content, "alone"])
    )
    assert_same_rows(
        column_types_df.drop("file_id", "column_no"),
        [
            ("whole", "bigint", 1, 1),
            ("huge", "double", 2, 0),
            ("real", "double", 2, 0),
            ("month", "string", 2, 0),
            ("blank", "double", 0, 2),
            ("alone", "double", 0, 0),
        ],
    )


RECORD = '{"year_month": "2025-01", "sector": "a"}'
ENVELOPE = f'{{"rows": [{RECORD}]}}'
EDGE_CASE_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"rows"',
        RECORD,
        f"[{RECORD}]",
        f"[{ENVELOPE}]",
        ENVELOPE[:-1],
    ),
    *(
        ENVELOPE + suffix
        for suffix in (" \n", " x", ENVELOPE, f",{ENVELOPE}", "]", ",", ',{"seal":0}]')
    ),
    *(
        f'{{"rows": {rows}}}'
        for rows in ("[]", "null", "{}", '""', "7", "[{}]", RECORD, '"[]"')
    ),
    *(
        f'{{"rows": [{RECORD}, {item}]}}'
        for item in ("null", "1", '""', '"x"', "[]", f"[{RECORD}]", "")
    ),
    *(
        f'{{"rows": [{item}, {RECORD}], "more": 1}}'
        for item in ("true", "[1]", '{"x": {"y": [1]}}')
    ),
    *(
        ENVELOPE[:-1] + suffix
        for suffix in (', "x": }', ', "x": NaN}', ', "seal": 1}', ', "x": 01}', ",}")
    ),
    ENVELOPE.replace('"', "'"),
    ENVELOPE.replace("rows", "Rows"),
    ENVELOPE.replace('"a"', '"a\nb"'),
    ENVELOPE.replace('"a"', '"a", "sector": "b"'),
    BOM + ENVELOPE,
]
json_values = st.sampled_from(
    [
        None,
        True,
        7,
        -2.5e-7,
        10**25,
        202501,
        "2025-01",
        "2025/2",
        " 1e3 ",
        "NaN",
        "",
        'é"\\',
        [1],
        {"a": 1},
    ]
)
json_records = st.dictionaries(
    st.sampled_from(["year_month", "sector", "Sector", AMOUNT_COL, "x"]), json_values
)
json_bodies = st.lists(json_records, max_size=3).map(
    lambda rows: json.dumps({"rows": rows})
)
EDGE_CASE_CSV = [
    "year_month,sector",
    "sector,year_month,sector\na,2025-01,b",
    "year_month ,sector\n2025-01,a",
    "year_month\n2025-01",
    f"{BOM}year_month,sector,{AMOUNT_COL}\r\n2025-01, A ,junk\r\n2025-02,a, 5 \r\n2025-03,a",
    '"year_month,sector"\n"2025-01,a"',
    "year_month,sector\n2025-01,NA",
    'year_month,sector\n2025-01,"a',
]


@given(st.lists(json_bodies, min_size=100, max_size=120))
@example(EDGE_CASE_JSON)
def test_request_decoding_and_validation_match_reference_parser(spark, bodies):
    raw_requests = [
        *(("json", b) for b in bodies),
        *(("csv", b) for b in EDGE_CASE_CSV),
        ("xml", ENVELOPE),
    ]
    rows = [
        (request_id, None, kind, body)
        for request_id, (kind, body) in enumerate(raw_requests)
    ]
    requests_df = create_small_dataframe(
        spark, rows * 2, STREAM_SCHEMAS["scoring_requests"]
    )
    validated_df = requests.validate(requests.decode_requests(requests_df))

    expected = [by_hand.parse_request(kind, body) for kind, body in raw_requests]
    statuses = {
        raw_requests[request_id]: status
        for request_id, status in collect_rows(
            validated_df.select("request_id", "status")
        )
    }
    assert statuses == {
        request: status for request, (status, _) in zip(raw_requests, expected)
    }
    assert_same_rows(
        requests.explode_request_records(validated_df),
        [
            (request_id, record_no, *record)
            for request_id, (_, records) in enumerate(expected)
            for record_no, record in enumerate(records, 1)
        ],
    )
