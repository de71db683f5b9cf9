"""Test physical plan properties that do not affect results but determine performance on large tables."""

import re

import pytest

from tallyloom.plans.listings.features import listings_features
from tallyloom.plans.price.scoring import price_request_validation
from tallyloom.plans.shop.reports import shop_category_pivot
from tallyloom.plans.vectors.neighbours import factor_neighbours
from tests.support import get_sample_data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job):
        job(spark, get_sample_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_prune_unused_columns(plan_of):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(listings_features)) == [
        "id:bigint,building_id:bigint,floor:int,rooms:int,total_area:double",
        "id:bigint,build_year:int,floors_total:int",
    ]


def test_request_body_is_decoded_once(plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython",
                plan_of(price_request_validation),
                re.MULTILINE,
            )
        )
        == 1
    )
