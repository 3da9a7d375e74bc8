"""Repair of quarantined records. All values are made up for the test."""

from wharfline.plans.raw import repaired_records
from wharfline.schemas import ORDER

FINE = {"order_key": "7", "cust_key": "8", "order_status": "O", "total_price": "5", "order_date": "2025-01-02", "order_priority": None, "clerk": " x ", "ship_priority": "0"}
#: Failing field, its text, and the typed value after repair, or "fails".
CASES = [
    ("order_key", " ORD-12 ", 12), ("order_key", "ord-12", "fails"), ("order_key", "ORD-", None), ("cust_key", "ORD-12", "fails"),
    ("total_price", "1,234.50", 1235), ("total_price", "1,234,567", 1234567), ("total_price", "12,50", "fails"), ("total_price", "1,2345", "fails"),
    ("total_price", "N/A", None), ("total_price", "#VALUE!", "fails"), ("order_date", "2024/03/01", "2024-03-01"), ("order_date", "2024/04/31", "fails"),
    ("order_date", " ", None), ("order_status", " O ", "O"), ("order_status", "OPEN", "fails"), ("ship_priority", "10", "fails"),
]


def test_failing_fields_with_one_reading_are_repaired(spark):
    rows = [("order", 1, "f", n, None, [field], list((FINE | {field: text}).values())) for n, (field, text, _) in enumerate(CASES)]
    schema = "entity string, file_id long, file_name string, record_no long, load_ts timestamp_ntz, reasons array<string>, fields array<string>"
    got = {r.record_no: r for r in repaired_records(ORDER, spark.createDataFrame(rows, schema)).collect()}
    for n, (field, text, want) in enumerate(CASES):
        value = got[n][field]
        assert got[n].reasons == ([field] if want == "fails" else []), (field, text)
        if want != "fails":
            assert (value if value is None or isinstance(want, int) else str(value)) == want, (field, text)
        assert got[n].clerk == " x "
