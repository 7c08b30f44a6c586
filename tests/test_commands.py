"""The commands for the two deployed jobs. All orders are made up."""

from __future__ import annotations

import uuid

from solelake import __main__ as commands
from solelake.sources.layers import read_table

HEADER = "order_id,order_date,brand,units_sold,base_price_usd,sales_channel,country\n"


def test_files_that_land_reach_the_kpi_tables(spark, tmp_path):
    landing, lake = tmp_path / "landing", str(tmp_path / "lake")
    landing.mkdir()
    run = ["on-arrival", "--landing", str(landing), "--warehouse", lake, "--checkpoint", str(tmp_path / "ck")]
    (landing / "a.csv").write_text(HEADER + "A,05/03/2021,b,2,10,Online,UK\nB,06/03/2021,b,1,5,Online,UK\n")
    assert commands.main(run) == 0
    assert commands.main(run) == 0  # nothing new
    (landing / "b.csv").write_text(HEADER + "C,07/03/2021,b,1,5,,UK\n")
    assert commands.main(run) == 1  # an order without a channel has no place in the KPI tables
    overall = read_table(spark, f"{lake}/gold", member="gold_overall_metrics").first()
    assert (overall.total_orders, float(overall.total_revenue_usd)) == (2, 25.0)
