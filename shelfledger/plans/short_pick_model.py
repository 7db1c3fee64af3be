"""Predict which picks will fall short of the requested quantity.

Each feature known before a pick (product, block, request size and so on) shifts the overall log-odds
according to the historical short-pick rate for its value. Rare values are smoothed towards the overall
rate, and unseen values have no effect. The model is stored as a DataFrame, so it scales with the
catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.functions.clock import local_to_utc

OVERALL_FEATURE = "overall"

FEATURES = {
    OVERALL_FEATURE: "''",
    "size": "string(floor(2 * log2(greatest(qty, 1))))",
    "product": "requested_product_code",
    "block": "sk_block",
    "picker": "picker",
    "destination": "destination",
    "warehouse": "source_warehouse",
}

# Smoothing prior: each feature value starts with this many pseudo-observations at the overall rate.
PRIOR_PICKS = 12

# Number of buckets that risk scores are binned into when computing ROC AUC.
_RANK_STEPS = 1000


def build_labelled_picks(picks: DataFrame, split_time: str, timezone: str) -> DataFrame:
    """Deduplicate picks that have both quantities, adding features, the `is_short` label and the `is_later` split."""
    features = ", ".join(
        f"'{name}', coalesce({expr}, '')" for name, expr in FEATURES.items()
    )
    input_columns = [
        "qty",
        "requested_product_code",
        "sk_block",
        "picker",
        "destination",
        "source_warehouse",
    ]
    return (
        picks.filter("qty is not null and picked is not null")
        .withColumn("is_later", col("picked_at") >= local_to_utc(split_time, timezone))
        .selectExpr("seq", "is_later", "picked < qty as is_short", *input_columns)
        .distinct()
        .selectExpr("seq", "is_later", "is_short", f"map({features}) as features")
    )


def _explode_features(picks: DataFrame) -> DataFrame:
    return picks.selectExpr("seq", "is_short", "explode(features) as (feature, value)")


def fit(picks: DataFrame) -> DataFrame:
    """Estimate the log-odds `effect` of each `feature` and `value`. The overall row is the intercept."""
    overall_rate = picks.selectExpr(
        "(count_if(is_short) + 1) / (count(*) + 2)"
    ).scalar()
    counts = _explode_features(picks).groupBy("feature", "value")
    counts = counts.agg(
        F.expr("count(*) as picks"), F.expr("count_if(is_short) as short_picks")
    )
    odds = f"(short_picks + {PRIOR_PICKS} * rate) / (picks - short_picks + {PRIOR_PICKS} * (1 - rate))"
    effect = f"ln({odds}) - if(feature = '{OVERALL_FEATURE}', 0, ln(rate / (1 - rate))) as effect"
    return counts.withColumn("rate", overall_rate).selectExpr(*counts.columns, effect)


def score(picks: DataFrame, model: DataFrame) -> DataFrame:
    effects = _explode_features(picks).join(model, ["feature", "value"], "left")
    return effects.groupBy("seq", "is_short").agg(
        F.expr("1 / (1 + exp(-coalesce(sum(effect), 0))) as risk")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a short pick gets a higher risk score than a complete one."""
    buckets = scored.groupBy(F.expr(f"floor(risk * {_RANK_STEPS}) as step")).agg(
        F.expr("count_if(is_short) as short"),
        F.expr("count_if(not is_short) as complete"),
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(step, short, complete))),
        (0D as below, 0D as pairs),
        (so_far, s) -> (so_far.below + s.complete as below,
                        so_far.pairs + s.short * (so_far.below + s.complete / 2) as pairs)).pairs"""
    return buckets.selectExpr(
        "sum(short + complete) as picks",
        "sum(short) as short_picks",
        f"try_divide({concordant_pairs}, double(sum(short)) * sum(complete)) as roc_auc",
    )
