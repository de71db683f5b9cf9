"""First retraining stage: build training pairs before the split date and test events from that date onward."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.parsing import epoch_millis
from tallyloom.operators.interactions import (
    PAIR_KEYS,
    filter_min_support,
    interaction_strength,
    filter_k_core,
)
from tallyloom.operators.joins import filter_known_values
from tallyloom.operators.monitoring import add_up
from tallyloom.operators.splits import quantile_time_split
from tallyloom.plans.shop.events import (
    CART_ADD,
    DEFAULTS,
    EVENT_WEIGHTS,
    ShopParams,
    read_events,
    usable,
    to_operator_columns,
    to_shop_columns,
)
from tallyloom.sources.files import read_parquet, write_parquet
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.workspace import materialize, resolve_output_folder, temporary

_PAIRS_SCHEMA = "visitorid long, itemid long, strength long"
_TEST_SCHEMA = "visitorid long, itemid long, event string, ts timestamp"
_MILLIS_PER_DAY = 86_400_000


class PreparedData(NamedTuple):
    """Materialized training pairs, and test events restricted to visitors and items seen in training."""

    pairs: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, raw: DataFrame, params: ShopParams) -> PreparedData:
        with temporary(_build_training_pairs(raw, params)) as weighted_pairs:
            pairs = materialize(_filter_supported_pairs(weighted_pairs, params))
        return cls(pairs, _get_test_events(raw, pairs, params))

    @classmethod
    def write(
        cls,
        raw: DataFrame,
        folder: str,
        params: ShopParams,
        strengths_dir: str | None = None,
    ) -> PreparedData:
        """Write the training pairs and test events to ``folder``.

        Set ``strengths_dir`` to the output of an up-to-date strength stream to avoid scanning historical events.
        """
        source = (
            _build_pairs_from_daily_strengths(raw, strengths_dir, params)
            if strengths_dir
            else _build_training_pairs(raw, params)
        )
        with temporary(source) as weighted_pairs:
            pairs = write_parquet(
                to_shop_columns(_filter_supported_pairs(weighted_pairs, params)),
                f"{folder}/training_pairs",
            )
        write_parquet(
            to_shop_columns(_get_test_events(raw, to_operator_columns(pairs), params)),
            f"{folder}/test_events",
        )
        return cls.read(raw.sparkSession, folder)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> PreparedData:
        return cls(
            to_operator_columns(
                read_parquet(spark, f"{folder}/training_pairs", _PAIRS_SCHEMA)
            ),
            to_operator_columns(
                read_parquet(spark, f"{folder}/test_events", _TEST_SCHEMA)
            ),
        )

    @property
    def users(self) -> DataFrame:
        """Distinct returning visitors in the test set."""
        return self.test.select("user_id").distinct()


def get_daily_strengths_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of user-item interaction strengths, aggregated daily so training can use any split date."""
    keys = ["event_date", *PAIR_KEYS]
    schema = "event_date date, user_id long, item_id long, strength long"
    return KeyedTable(
        spark, f"{folder}/strengths/daily", schema, keys, lambda df: add_up(df, keys)
    )


def shop_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: ShopParams = DEFAULTS,
) -> DataFrame:
    """Write the weighted training pairs and test events, excluding visitors and items below minimum support."""
    return to_shop_columns(
        PreparedData.write(
            read_events(spark, data_dir), resolve_output_folder(spark, out_dir), params
        ).pairs
    )


def shop_support_core(
    spark: SparkSession, data_dir: str, params: ShopParams = DEFAULTS
) -> DataFrame:
    """Return the k-core of the training pairs by iteratively removing visitors and items below minimum support."""
    pairs = _build_training_pairs(read_events(spark, data_dir), params)
    return to_shop_columns(filter_k_core(pairs, params.min_items, params.min_visitors))


def shop_label_windows(
    spark: SparkSession, data_dir: str, params: ShopParams = DEFAULTS
) -> DataFrame:
    """Split test events into ``label`` and ``late`` periods, using an earlier cutoff if ``late`` has no cart adds."""
    test_events = materialize(
        PreparedData.of(read_events(spark, data_dir), params).test
    )
    label_events, late_events = quantile_time_split(
        test_events,
        params.label_quantile,
        params.fallback_quantile,
        col("event") == CART_ADD,
    )
    periods = label_events.withColumn("period", lit("label")).unionByName(
        late_events.withColumn("period", lit("late"))
    )
    return to_shop_columns(periods)


def _build_training_pairs(raw: DataFrame, params: ShopParams) -> DataFrame:
    return interaction_strength(usable(raw.filter(_is_training(params))), EVENT_WEIGHTS)


def _build_pairs_from_daily_strengths(
    raw: DataFrame, strengths_dir: str, params: ShopParams
) -> DataFrame:
    """Build the same pairs as :func:`_build_training_pairs` from stored daily strengths.

    Uses daily aggregates for full days before the split and raw events for the split day itself.
    """
    strengths_table = get_daily_strengths_table(raw.sparkSession, strengths_dir)
    if not strengths_table.exists():
        raise FileNotFoundError(f"no strengths are stored in {strengths_dir}")
    day_start_ms = epoch_millis(params.split_date) // _MILLIS_PER_DAY * _MILLIS_PER_DAY
    full_day_pairs = strengths_table.read().filter(
        col("event_date") < datetime.fromtimestamp(day_start_ms / 1000, UTC).date()
    )
    split_day_pairs = _build_training_pairs(
        raw.filter(col("timestamp_ms") >= day_start_ms), params
    )
    return add_up(
        full_day_pairs.drop("event_date").unionByName(split_day_pairs), PAIR_KEYS
    )


def _filter_supported_pairs(pairs: DataFrame, params: ShopParams) -> DataFrame:
    return filter_min_support(pairs, params.min_items, params.min_visitors)


def _get_test_events(raw: DataFrame, pairs: DataFrame, params: ShopParams) -> DataFrame:
    return filter_known_values(
        usable(raw.filter(~_is_training(params))), pairs, ["user_id", "item_id"]
    )


def _is_training(params: ShopParams) -> Column:
    """Build the training filter on raw ``timestamp_ms`` so predicate pushdown can skip files and row groups."""
    return col("timestamp_ms") < epoch_millis(params.split_date)
