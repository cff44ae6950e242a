"""Test ingestion of CSV exports. All test data, including the malformed records, is synthetic."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, count_validated_records
from tillwise.plans.ingest import ingest_customer_list, ingest_raw_exports
from tillwise.sources.exports import ARTICLE_EXPORT, CUSTOMER_EXPORT, PURCHASE_EXPORT
from tillwise.sources.tables import CUSTOMERS, LOAD_SUMMARY, QUARANTINE, InputError

PURCHASES_CSV = """\
price,till,t_dat,customer_id,article_id,sales_channel_id
9.99,A,2020-01-05,17,0001,1
9.99,A,2020-01-05,17,0001,1
-3,B,2020-02-29,,0002,
,B,2019-12-31,018,1,2
5,B,2020-03-01,19,"",2
price,till,t_dat,customer_id,article_id,sales_channel_id
1,C,2019-02-29,17,0001,1
1,C,2020-01-05,0af3,0001,1
"9,99",C,2020-01-05,17,0001,1
1,C,2020-01-05,17,0001,web
4.50,C
2,C,2020-01-05,17,00,01,1
"""
ARTICLES_CSV = """\
detail_desc,article_id,product_group_name
"two
lines, a ""quote"" and a backslash\\",0001,"Coats, Jackets"
,0002,Hats
,0002,
draft,,Shoes
"""
CUSTOMERS_CSV = """\
club_member_status,postal_code,age,customer_id
 active ,x,49.0,17
"",y,,18
LEFT CLUB,z,999,18
"""


@pytest.fixture
def raw_dir(tmp_path):
    export_dir = tmp_path / "raw exports"
    export_dir.mkdir()
    for name, text in {
        PURCHASE_EXPORT: PURCHASES_CSV,
        ARTICLE_EXPORT: ARTICLES_CSV,
        CUSTOMER_EXPORT: CUSTOMERS_CSV,
    }.items():
        (export_dir / name).write_text(text)
    return export_dir


def test_ingest_casts_categorizes_quarantines_and_reports_idempotently(
    spark, raw_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    ingest_raw_exports(spark, str(raw_dir), out_dir=out_dir)
    assert_rows_equal(
        ingest_raw_exports(spark, str(raw_dir), out_dir=out_dir),
        [
            (17, "0001", 9.99, date(2020, 1, 5), "Coats, Jackets", 1),
            (17, "0001", 9.99, date(2020, 1, 5), "Coats, Jackets", 1),
            (None, "0002", -3.0, date(2020, 2, 29), "Hats", None),
            (None, "0002", -3.0, date(2020, 2, 29), None, None),
            (18, "1", None, date(2019, 12, 31), None, 2),
            (19, None, 5.0, date(2020, 3, 1), None, 2),
        ],
    )
    assert_rows_equal(
        QUARANTINE.read(spark, out_dir, "export_file", "price", "reason"),
        [
            (PURCHASE_EXPORT, "price", "bad_date"),
            (PURCHASE_EXPORT, "1", "bad_date"),
            (PURCHASE_EXPORT, "1", "bad_customer"),
            (PURCHASE_EXPORT, "9,99", "bad_price"),
            (PURCHASE_EXPORT, "1", "bad_channel"),
            (PURCHASE_EXPORT, "4.50", "bad_date"),
            (PURCHASE_EXPORT, "2", "extra_fields"),
        ],
    )
    assert_rows_equal(
        CUSTOMERS.read(spark, out_dir),
        [(17, 49, " active "), (18, None, None), (18, 999, "LEFT CLUB")],
    )
    assert_rows_equal(
        LOAD_SUMMARY.read(spark, out_dir),
        [(6, date(2019, 12, 31), date(2020, 3, 1), 3, 7)],
    )


def test_text_ids_are_preserved_verbatim(spark, raw_dir, no_broadcast):
    lines_df = ingest_raw_exports(spark, str(raw_dir), text_ids=True)
    assert {row.customer_id for row in lines_df.collect()} == {
        "17",
        "018",
        "19",
        "0af3",
        None,
    }


def test_missing_column_fails_before_writing_output(spark, raw_dir, tmp_path):
    (raw_dir / ARTICLE_EXPORT).write_text("article_id,colour\n0001,red\n")
    with pytest.raises(InputError, match="product_group_name"):
        ingest_raw_exports(spark, str(raw_dir), out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_error_names_missing_export(spark, tmp_path):
    with pytest.raises(InputError, match=CUSTOMER_EXPORT):
        ingest_customer_list(spark, str(tmp_path))


def test_reads_csv_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / CUSTOMER_EXPORT).write_bytes(
        b"\xef\xbb\xbfcustomer_id,age,club_member_status\r\n1,20,ACTIVE\r\n"
    )
    assert_rows_equal(ingest_customer_list(spark, str(tmp_path)), [(1, 20, "ACTIVE")])


def test_quoted_fields_preserve_backslashes_and_control_characters(spark, tmp_path):
    (tmp_path / CUSTOMER_EXPORT).write_text(
        'customer_id,age,club_member_status\n1,20,"a\0b\\""\\"\n'
    )
    assert_rows_equal(
        ingest_customer_list(spark, str(tmp_path)), [(1, 20, 'a\0b\\"\\')]
    )


def test_rejects_part_files_with_mismatched_column_order(spark, tmp_path):
    export_dir = tmp_path / CUSTOMER_EXPORT
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        "customer_id,age,club_member_status\n1,20,ACTIVE\n"
    )
    (export_dir / "b.csv").write_text(
        "age,customer_id,club_member_status\n30,2,ACTIVE\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest_customer_list(spark, str(tmp_path))


@pytest.mark.parametrize(
    "record", ['9.99,A,2020-01-05,17,"00\n01",1', '9.99,A,2020-01-05,17,0001,"1\n2"']
)
def test_quoted_newline_requires_multiline_and_is_preserved(
    spark, raw_dir, tmp_path, record
):
    out_dir = tmp_path / "out"
    (raw_dir / PURCHASE_EXPORT).write_text(
        f"{PURCHASES_CSV.splitlines()[0]}\n{record}\n"
    )
    with pytest.raises(Exception, match="pass --multiline"):
        ingest_raw_exports(spark, str(raw_dir), out_dir=str(out_dir))
    assert not out_dir.exists()
    lines_df = ingest_raw_exports(
        spark, str(raw_dir), out_dir=str(out_dir), multiline=True
    )
    quarantined_df = QUARANTINE.read(spark, str(out_dir), "sales_channel_id")
    assert_rows_equal(
        lines_df.select("article_id").union(quarantined_df), [(record.split('"')[1],)]
    )


def test_each_purchase_record_is_parsed_once(spark, raw_dir, monkeypatch, no_broadcast):
    parsed_count = count_validated_records(spark, monkeypatch, "tillwise.plans.ingest")
    ingest_raw_exports(spark, str(raw_dir)).collect()
    assert parsed_count.value == len(PURCHASES_CSV.splitlines()) - 1
