"""Stream-maintained totals equal the batch jobs, whatever the arrival
order and however often the stream restarts.  Rows are made up for the
test."""

import pytest

from marketfin.plans import clean
from marketfin.sources.schemas import TABLES
from marketfin.streaming.ingest import ingest_available, ingested_row_counts, read_ingested
from marketfin.streaming.keyed import best_row_changes
from marketfin.streaming.totals import (daily_order_status_counts, payment_type_totals,
                                        start_daily_order_status_counts, start_payment_type_totals)

PAYMENT_COLS = [f.name for f in TABLES["raw.order_payments"].fields]
ORDER_COLS = [f.name for f in TABLES["raw.orders"].fields]

# Deliveries in arrival order: a later, smaller duplicate replaces an earlier
# row of the same key; exact repeats change nothing; an invalid winner
# removes the key's contribution.
PAYMENT_DELIVERIES = [
    [("o1", "1", "voucher", "1", "10.00"), ("o2", "1", "boleto", "1", "5.00"), ("o3", "1", "credit_card", "3", "abc")],
    [("o1", "1", "credit_card", "2", "99.00"), ("o2", "1", "boleto", "1", "5.00"), ("o4", "1", "debit_card", "1", "1.50")],
    [("o4", "1", "Debit", "1", "1.50"), ("o5", "2", "voucher", "1", "0.00"), ("", "1", "boleto", "1", "3.00")],
]

ORDER_DELIVERIES = [
    [("o1", "c1", "delivered", "2021-01-01 10:00:00", None, None, None, None),
     ("o2", "c2", "shipped", "2021-01-02 10:00:00", None, None, None, None)],
    [("o3", "c3", "delivered", "2021-01-01 23:00:00", None, None, None, None),
     ("o2", "c2", "canceled", "2021-01-02 10:00:00", None, None, None, None)],
    [("o1", "c0", "delivered", "2020-12-31 10:00:00", None, None, None, None),  # late, smaller: replaces o1
     ("o4", "c4", "processing", "bad", None, None, None, None)],
]


def _batch(spark, deliveries, cols):
    rows = [r for d in deliveries for r in d]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_payment_type_totals_match_batch(spark, tmp_path):
    source, state = tmp_path / "landing", str(tmp_path / "state")
    for i, rows in enumerate(PAYMENT_DELIVERIES):
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PAYMENT_COLS)) \
            .write.parquet(str(source / f"d{i}"))
        start_payment_type_totals(spark, f"{source}/*", state).awaitTermination()
    got = {r["payment_type"]: (r["total_transactions"], r["total_payment_value"])
           for r in payment_type_totals(spark, state).collect()}
    batch = clean.clean_payments(_batch(spark, PAYMENT_DELIVERIES, PAYMENT_COLS))
    expected = {}
    for r in batch.collect():
        n, v = expected.get(r["payment_type"], (0, None))
        value = r["payment_value"]
        expected[r["payment_type"]] = (n + 1, v if value is None else (v or 0) + value)
    assert set(got) == set(expected)
    for key, (n, v) in expected.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(v)
    assert got["credit_card"] == (2, 99.0)


def test_daily_status_counts_take_late_rows(spark, tmp_path):
    source, state = tmp_path / "landing", str(tmp_path / "state")
    for i, rows in enumerate(ORDER_DELIVERIES):
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ORDER_COLS)).write.parquet(str(source / f"d{i}"))
        start_daily_order_status_counts(spark, f"{source}/*", state).awaitTermination()
    got = {(str(r["purchase_date"]), r["order_status"]): r["orders"]
           for r in daily_order_status_counts(spark, state).collect()}
    assert got == {("2020-12-31", "delivered"): 1, ("2021-01-01", "delivered"): 1,
                   ("2021-01-02", "canceled"): 1, ("None", "processing"): 1}


def test_file_ingest_loads_each_file_once(spark, tmp_path):
    landing, raw, ckpt = tmp_path / "landing", str(tmp_path / "raw"), str(tmp_path / "ckpt")
    (landing / "raw_sellers" / "d0").mkdir(parents=True)
    (landing / "raw_sellers" / "d0" / "a.csv").write_text("seller_id,seller_state,seller_city,seller_zip_code_prefix\n"
                                                          's1,SP,"x, y",01001\n')
    ingest_available(spark, str(landing), raw, ckpt, exports=["raw_sellers"])
    (landing / "raw_sellers" / "d1").mkdir()
    (landing / "raw_sellers" / "d1" / "b.csv").write_text("seller_zip_code_prefix,seller_id,seller_city,seller_state\n"
                                                          "20001,s2,,RJ\n")
    ingest_available(spark, str(landing), raw, ckpt, exports=["raw_sellers"])
    ingest_available(spark, str(landing), raw, ckpt, exports=["raw_sellers"])  # nothing new
    rows = {r["seller_id"]: tuple(r) for r in read_ingested(spark, raw, "raw_sellers").collect()}
    assert rows == {"s1": ("s1", "01001", "x, y", "SP"), "s2": ("s2", "20001", None, "RJ")}
    assert ingested_row_counts(spark, raw, ["raw_sellers"]).first()["row_count"] == 2


def test_many_keys_share_few_state_entries(spark, tmp_path):
    source, columns = tmp_path / "landing", "k string, part string, value string"
    first = [(f"k{i}", None if i % 7 == 0 else "1", f"{i + 1000}") for i in range(300)]
    second = [(k, part, "0" if i % 2 else "9999") for i, (k, part, _) in enumerate(first)] + [("new", "1", None)]
    found = {}
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, columns).write.parquet(str(source / f"d{i}"))
        changes = best_row_changes(spark.readStream.schema(columns).parquet(f"{source}/*"), ["k", "part"], entries=4)

        def fold(batch, _):
            for row in batch.collect():
                found[tuple(row)[1:]] = found.get(tuple(row)[1:], 0) + row["_sign"]

        query = changes.writeStream.option("checkpointLocation", str(tmp_path / "state")).foreachBatch(fold).trigger(availableNow=True).start()
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
    best = {(k, part): min(a, b) for (k, part, a), (_, _, b) in zip(first, second)} | {("new", "1"): None}
    assert {row for row, count in found.items() if count} == {(*key, value) for key, value in best.items()}
    assert set(found.values()) == {0, 1}
