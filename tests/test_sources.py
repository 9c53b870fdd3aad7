"""Sources and sinks keep values and types through a write and read back."""

import os
import tempfile
import uuid

from kinora.operators.purchases import accepted_purchases, rejected_purchases, stage_purchases
from kinora.sources import feeds


def scratch():
    return tempfile.mkdtemp(prefix="kinora-sources-")


def test_purchase_upload_csv_by_position(spark):
    folder = scratch()
    path = os.path.join(folder, "upload_202101_0001.csv")
    # Made-up upload lines: quoted comma, doubled quote, missing markers and a bad customer.
    with open(path, "w") as f:
        f.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        f.write('1001,A1,"lamp, red",2,2021-01-05 10:00:00,2.55,12873.0,United Kingdom\n')
        f.write('1002,B2,"say ""hi""",1,2021-01-05 10:00:00,1.6,12873,France\n')
        f.write("1003,C3,pen,1,2021-01-05 10:00:00,1.0,NA,France\n")
        f.write("1004,C3,pen,1,2021-01-05 10:00:00,1.0,,France\n")
        f.write("1005,C3,pen,1,2021-01-05 10:00:00,1.0,17O42.0,France\n")
    raw = feeds.read_purchase_upload_csv(spark, path)
    assert raw.columns == feeds.PURCHASE_ROW_COLUMNS
    good = accepted_purchases(raw).orderBy("invoice_number").collect()
    assert [(r.detail, r.customer_id, r.unit_price) for r in good] == [
        ("lamp, red", "12873", 2.549999952316284),
        ('say "hi"', "12873", 1.600000023841858),
    ]
    assert [r.source_file for r in raw.collect()][0] == "upload_202101_0001.csv"
    reasons = sorted(r.reason for r in rejected_purchases(raw).collect())
    assert reasons == ["bad_customer", "missing_customer", "missing_customer"]
    staged = stage_purchases(accepted_purchases(raw)).orderBy("unit_price").collect()
    assert [r.unit_price for r in staged] == [1.6, 2.55]
