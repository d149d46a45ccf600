"""Jobs without a DuckDB statement: approximate counts, documents, images and quarantine."""

import base64
import hashlib
import json
import os
import re
import tempfile

import pyarrow.parquet as pq

from marketweave.functions.json_text import parse_array
from marketweave.plans import dashboard, ingest
from marketweave.sources.commands import command_quarantine
from tests.compare import duck


def test_customers_approx_within_five_percent(spark, sf):
    exact = {r.supplierID: r.totalcustomers for r in dashboard.supplier_kpis(spark, sf).collect()
             if r.totalcustomers > 0}
    approx = {r.supplierID: r.customers for r in dashboard.supplier_customers_approx(spark, sf).collect()}
    assert set(approx) >= set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_dashboard_parts_agree_with_their_jobs(spark, sf):
    parts = dashboard.supplier_dashboard(spark, sf).collect()
    doc = {r.supplierID: r for r in parts}
    kpis = {r.supplierID: r for r in dashboard.supplier_kpis(spark, sf).collect()}
    assert set(doc) == set(kpis)
    for k, r in kpis.items():
        assert (doc[k].sales, doc[k].pending, doc[k].profit) == (r.sales, r.pending, r.profit)
    best = {}
    for r in dashboard.supplier_bestsellers(spark, sf).collect():
        best.setdefault(r.supplierID, []).append((r.rank, r.product_name, r.units))
    for k, d in doc.items():
        assert [(b.rank, b.product_name, b.units) for b in d.bestsellers] == sorted(best.get(k, []))
    orders = {}
    for r in dashboard.supplier_orders(spark, sf).collect():
        orders.setdefault(r.supplierID, []).append((r.rank, r.orderID))
    assert max(map(len, orders.values())) > 20
    for k in doc:
        listed = [(o.rank, o.orderID) for part in sorted((p for p in parts if p.supplierID == k), key=lambda p: p.part) for o in part.orders]
        assert listed == sorted(orders.get(k, []))


def test_json_text_is_one_array(spark):
    # Made-up texts around and after a JSON array.
    texts = ['[{"a":"x"}]', ' \n[{"a":"x"}]\n\t', "[] []", '[{"a":"x"}] [1]', "[],[]", '{"a":"x"}', "[]}", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i for r in rows.where(parse_array("t", "array<struct<a:string>>").isNotNull()).collect()}
    assert found == {0, 1}


def test_command_quarantine_names_the_reason(spark):
    rows = spark.createDataFrame([(1, "product.view", None), (2, "no.such", "{}"), (3, "card.add", "{}x"), (4, "card.add", None)], "seq long, op string, body string")
    assert {tuple(r) for r in command_quarantine(rows).collect()} == {(2, "unknown_op"), (3, "bad_body"), (4, "missing_body")}


def test_image_ingest_decodes_like_python(spark, sf):
    rows = {(r.seq, r.position): r for r in ingest.image_ingest(spark, sf).collect()}
    cmds = pq.read_table(os.path.join(sf, "commands.parquet")).to_pylist()
    seen = set()
    for c in cmds:
        if c["op"] != "product.create" or c["seq"] in seen:
            continue
        seen.add(c["seq"])
        try:
            body = json.loads(c["body"]) if c["body"] else None
        except ValueError:
            body = None
        if not isinstance(body, dict) or not isinstance(body.get("picture"), list):
            continue
        for i, entry in enumerate(body["picture"]):
            r = rows[(c["seq"], i)]
            m = re.fullmatch(r"data:([^;,]+);base64,(.+)", entry) if isinstance(entry, str) else None
            data = None
            if m:
                try:
                    data = base64.b64decode(m.group(2), validate=True)
                except ValueError:
                    data = None
            assert r.ok == (data is not None), (c["seq"], i)
            if data is not None:
                assert bytes(r.bytes) == data and r.mime == m.group(1) and r.size == len(data)
                assert r.url.endswith(hashlib.sha256(data).hexdigest())


def test_snapshot_ingest_writes_typed_tables_and_quarantine(spark, sf):
    out = tempfile.mkdtemp(prefix="typed-")
    typed = ingest.snapshot_ingest(spark, sf, out=out)
    assert typed.count() > 0
    _, bad = duck(sf, """
        SELECT count(*) FROM requests
        WHERE NOT CASE WHEN json_valid(products) THEN json_type(products) = 'ARRAY' ELSE false END
           OR products IS NULL""")
    q = spark.read.parquet(os.path.join(out, "quarantine.parquet"))
    assert q.where("table_name = 'requests'").count() == bad[0][0]
    cart = spark.read.parquet(os.path.join(out, "cart.parquet"))
    assert dict(cart.dtypes)["items"].startswith("array<struct")
    jobs = spark.read.parquet(os.path.join(out, "model_jobs.parquet"))
    assert dict(jobs.dtypes)["payload"].startswith("struct")


def test_request_log_is_written_by_family(spark, sf):
    out = os.path.join(tempfile.mkdtemp(prefix="commands-"), "out")
    found = ingest.command_ingest(spark, sf, out=out)
    families = [spark.read.parquet(os.path.join(out, f)) for f in sorted(os.listdir(out)) if f.endswith("_commands.parquet")]
    refused = spark.read.parquet(os.path.join(out, "command_quarantine.parquet"))
    assert sum(f.count() for f in families) == found.where("body_ok").count()
    assert refused.count() == found.where("not body_ok").count() > 0
    assert not any({"cardNumber", "cvv"} & set(f.columns) for f in families)
