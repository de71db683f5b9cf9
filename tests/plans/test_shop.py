import itertools
import json
from datetime import date

import numpy as np
import pytest

from tallyloom.operators.factors import ALSParams
from tallyloom.operators.trees import BoostingParams
from tallyloom.plans.shop import ingest, reports, sql
from tallyloom.plans.shop.events import ShopParams
from tallyloom.sources.tables import read_table
from tallyloom.streaming.shop import shop_strength_stream
from tests.support import assert_matches_sql, rows, run_sql, get_sample_data_dir

SMALL_SHOP_PARAMS = ShopParams(
    als=ALSParams(factors=16, iterations=5), ranker=BoostingParams(trees=2, depth=3)
)


@pytest.fixture(scope="module")
def data():
    return get_sample_data_dir("sf0.01")


def query_items_by_visitor(query, data_dir):
    return (
        run_sql(query, data_dir)
        .to_pandas()
        .groupby("visitorid")
        .itemid.agg(set)
        .to_dict()
    )


def test_ingest_events_drops_invalid_timestamps_and_nulls_malformed_fields(
    spark, tmp_path
):
    # The malformed rows are synthetic test data.
    header = "timestamp,visitorid,event,itemid,transactionid"
    lines = [header, "0,7.0,view ,n/a,", "0,,,1,2", "soon,1,view,1,", "1e18,1,view,1,"]
    (tmp_path / "events.csv").write_text("\n".join(lines))
    events_df = ingest.ingest_events(
        spark, str(tmp_path / "events.csv"), str(tmp_path / "events")
    )
    assert rows(events_df.drop("ts")) == [
        (date(1970, 1, 1), None, None, 1, 2),
        (date(1970, 1, 1), 7, "view ", None, None),
    ]


def test_ingest_item_categories_handles_multiple_files_and_multiline_values(
    spark, tmp_path
):
    header = "timestamp,itemid,property,value\n"
    (tmp_path / "a.csv").write_text(
        header + '1,1,categoryid,5\n9,1,p1,"x\n9,1,categoryid,6"\n1,2,categoryid,7\n'
    )
    (tmp_path / "b.csv").write_text(
        header + "2,1,categoryid, 108.0 \n2,2,categoryid,unsorted\n"
    )
    assert rows(
        ingest.ingest_item_categories(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out")
    ) == [(1, 108), (2, None)]


def test_latest_item_categories_match_sql(spark, messy_data):
    categories_df = ingest.get_latest_item_categories(
        read_table(spark, messy_data, "item_properties")
    )
    assert_matches_sql(categories_df, sql.ITEM_CATEGORIES, messy_data)


def test_estimated_reach_is_within_five_percent(spark, any_data):
    exact_pdf = run_sql(sql.EXACT_DAILY_REACH, any_data).to_pandas()
    assert rows(reports.shop_daily_reach_approx(spark, any_data)) == [
        (
            period,
            size,
            pytest.approx(visitors, rel=0.05),
            pytest.approx(items, rel=0.05),
        )
        for period, size, visitors, items in exact_pdf.itertuples(index=False)
    ]
