from tallyloom.plans.listings.sql import LISTINGS
from tallyloom.plans.shop.ingest import ingest_events
from tallyloom.plans.shop.reports import shop_daily_funnel
from tallyloom.plans.shop.sql import DAILY_FUNNEL
from tallyloom.sources.files import export_table
from tallyloom.sources.tables import read_table
from tests.support import assert_matches_sql


def test_daily_funnel_on_ingested_events_matches_sql(spark, messy_data, tmp_path):
    export_table(read_table(spark, messy_data, "shop_events"), f"{tmp_path}/export")
    ingest_events(spark, f"{tmp_path}/export", f"{tmp_path}/shop_events.parquet")
    assert_matches_sql(
        shop_daily_funnel(spark, str(tmp_path)), DAILY_FUNNEL, messy_data
    )
