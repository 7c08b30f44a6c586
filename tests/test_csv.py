"""Reading delivered CSV files: header binding, quoting, missing tokens, line numbers."""

from __future__ import annotations

import datetime as dt


from solelake.operators import quality
from solelake.operators.constraints import drop_columns
from solelake.schemas import SOURCE_COLUMNS
from solelake.sources.feed import read_feed_csv

HEADER = ",".join(SOURCE_COLUMNS)


def _line(**cells):
    return ",".join(cells.get(c, "") for c in SOURCE_COLUMNS)


def _write(path, header, lines):
    path.write_text("\n".join([header] + lines) + "\n", encoding="utf-8")


def test_csv_cells_tokens_and_quotes(spark, tmp_path):
    # Made-up order lines: a quoted model with a doubled quote, a comma and a line break; NULL tokens.
    _write(tmp_path / "orders_1.csv", HEADER, [
        _line(order_id="A1", order_date="5/3/2021", brand="Nike", model_name='"x ""y"", z"', units_sold="2",
              base_price_usd="10", customer_rating="NA"),
        _line(order_id="A2", order_date="N/A", brand=" Puma ", model_name='"two\nlines"', units_sold="null",
              base_price_usd='"1,219"'),
    ])
    df = read_feed_csv(spark, str(tmp_path))
    rows = {r.order_id: r for r in df.collect()}
    assert rows["A1"].model_name == 'x "y", z' and rows["A1"].customer_rating is None
    assert rows["A2"].model_name == "two\nlines" and rows["A2"].brand == " Puma "
    assert rows["A2"].order_date is None and rows["A2"].units_sold is None and rows["A2"].base_price_usd == "1,219"
    assert rows["A1"].discount_percent is None
    assert sorted(r.src_row for r in rows.values()) == [1, 2]


def test_csv_header_binds_by_name(spark, tmp_path):
    reordered = list(reversed(SOURCE_COLUMNS))
    cells = {"order_id": "B1", "brand": "Asics", "units_sold": "3", "base_price_usd": "20"}
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    _write(tmp_path / "a" / "f.csv", HEADER, [_line(**cells)])
    _write(tmp_path / "b" / "f.csv", ",".join(reordered), [",".join(cells.get(c, "") for c in reordered)])
    a = read_feed_csv(spark, str(tmp_path / "a")).select(*SOURCE_COLUMNS).collect()
    b = read_feed_csv(spark, str(tmp_path / "b")).select(*SOURCE_COLUMNS).collect()
    assert a == b


def test_drop_audit_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a int, ingestion_timestamp int")
    assert drop_columns(df).columns == ["a"]
    assert drop_columns(df.withColumnRenamed("ingestion_timestamp", "ingestionTimestamp")).columns == ["a"]


def test_union_of_separately_run_rules(spark):
    a = spark.createDataFrame([("x", "missing brand")], "order_id string, rejection_reason string")
    b = spark.createDataFrame([("duplicate order_id", "y", 1)], "rejection_reason string, order_id string, extra int")
    out = quality.union_rejected([a, b])
    assert sorted((r.order_id, r.rejection_reason) for r in out.collect()) == [
        ("x", "missing brand"), ("y", "duplicate order_id")]


def test_files_with_different_headers_in_one_folder(spark, tmp_path):
    landing = tmp_path / "mixed"
    landing.mkdir()
    cells = {"order_id": "B1", "brand": "Asics", "units_sold": "3", "base_price_usd": "20", "discount_percent": "5"}
    _write(landing / "current.csv", HEADER, [_line(**cells)])
    # An older layout: other column order, and no discount column at all.
    older = [c for c in reversed(SOURCE_COLUMNS) if c != "discount_percent"]
    _write(landing / "older.csv", ",".join(older), [",".join({**cells, "order_id": "B2"}.get(c, "") for c in older),
                                                    ",".join({**cells, "order_id": "B3"}.get(c, "") for c in older)])
    rows = {r.order_id: r for r in read_feed_csv(spark, str(landing)).collect()}
    assert set(rows) == {"B1", "B2", "B3"}
    for oid in rows:
        assert (rows[oid].brand, rows[oid].units_sold, rows[oid].base_price_usd) == ("Asics", "3", "20")
    assert rows["B1"].discount_percent == "5" and rows["B2"].discount_percent is None
    assert sorted(r.src_row for r in rows.values()) == [1, 1, 2]
