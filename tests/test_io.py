"""CSV export reading and the relational database round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from shopmarts.sources.csv import read_csv_export
from shopmarts.sources.schemas import RAW_SCHEMAS


def test_csv_quoted_multiline_nulls_and_empty_strings(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up review rows: quotes, commas, a line break, emoji, an empty string and nulls
    text = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\n'
            '"r1","o1",5,"","Ótimo, \"\"perfeito\"\"\nchegou  cedo 😀",2022-01-02 00:00:00,2022-01-03 10:11:12\n'
            '"r2","o2",,,,2022-01-02 00:00:00,2022-01-04 00:00:00\n'
            '"r2","o2",,,,2022-01-02 00:00:00,2022-01-04 00:00:00\n')
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    rows = read_csv_export(spark, folder, RAW_SCHEMAS["order_reviews"]).orderBy("review_id").collect()
    assert len(rows) == 3
    assert rows[0]["review_comment_title"] == ""
    assert rows[0]["review_comment_message"] == 'Ótimo, "perfeito"\nchegou  cedo 😀'
    assert rows[0]["review_answer_timestamp"] == dt.datetime(2022, 1, 3, 10, 11, 12)
    assert rows[1]["review_score"] is None and rows[1]["review_comment_title"] is None


def test_zip_prefix_keeps_leading_zero(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n'
                '"c1","u1","01037","sao paulo","SP"\n')
    row = read_csv_export(spark, folder, RAW_SCHEMAS["customers"]).collect()[0]
    assert row["customer_zip_code_prefix"] == "01037"


def test_optional_na_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n'
                '"c1","u1","01037",NA,"SP"\n')
    kept = read_csv_export(spark, folder, RAW_SCHEMAS["customers"]).collect()[0]
    assert kept["customer_city"] == "NA"
    nulled = read_csv_export(spark, folder, RAW_SCHEMAS["customers"], na_tokens=("NA",)).collect()[0]
    assert nulled["customer_city"] is None and nulled["customer_zip_code_prefix"] == "01037"
