"""Request jobs: point and range requests, batch uploads, market requests and the prediction log.

Jobs read the stored request tables, drop repeated deliveries, and use the
default as-of date in place of the wall clock so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxdemand.operators import batches as B
from rxdemand.operators import market as MK
from rxdemand.operators import metrics as ME
from rxdemand.operators import ranges as RG
from rxdemand.operators import requests as RQ
from rxdemand.plans.common import DEFAULT_AS_OF, output_dir, table
from rxdemand.sources.requests import envelope_status, parse_batches
from rxdemand.sources.sinks import stored


def points(spark: SparkSession, root: str) -> DataFrame:
    return RQ.one_per_request(table(spark, root, "demand_requests"))


def ranges(spark: SparkSession, root: str) -> DataFrame:
    return RQ.one_per_request(table(spark, root, "range_requests"))


def valid_ranges(spark: SparkSession, root: str) -> DataFrame:
    return RG.valid_requests(ranges(spark, root), DEFAULT_AS_OF)


# --------------------------------------------------------------------------- point requests


def numeric_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of the raw point-request fields with the service's defaults."""
    return RQ.coerce_numbers(points(spark, root))


def request_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Normalised point requests."""
    return RQ.normalize(points(spark, root), DEFAULT_AS_OF).select(*RQ.NORMALIZED_COLUMNS)


def score_point_requests(requests: DataFrame) -> DataFrame:
    return RQ.score_points(RQ.normalize(RQ.one_per_request(requests), DEFAULT_AS_OF))


def point_request_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based score of every point request, written to the results table."""
    scored = score_point_requests(table(spark, root, "demand_requests"))
    return stored(spark, scored, f"{output_dir(spark, 'point_request_scoring')}/scored")


def season_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stated season against the season of the request date."""
    return RQ.season_consistency(points(spark, root))


def business_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Business-rule warnings on point requests."""
    return RQ.business_warnings(points(spark, root), DEFAULT_AS_OF)


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """Model features of point requests without history."""
    return RQ.request_features(points(spark, root))


def proxy_features(spark: SparkSession, root: str) -> DataFrame:
    """The legacy 35-feature vector of point requests."""
    return RQ.proxy_features(points(spark, root))


# --------------------------------------------------------------------------- range requests


def range_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """First failing strict rule per range request."""
    return RG.validate(ranges(spark, root), DEFAULT_AS_OF)


def lenient_request_check(spark: SparkSession, root: str) -> DataFrame:
    """Lenient service-side check of range requests."""
    return RG.lenient_check(ranges(spark, root))


def range_daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand of every valid range request."""
    return RG.daily_forecast(valid_ranges(spark, root))


def range_request_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per valid range request summary; the summary and the daily rows are written as result tables."""
    out = output_dir(spark, "range_request_summary")
    valid = valid_ranges(spark, root)
    daily = stored(spark, RG.daily_forecast(valid), f"{out}/daily")
    return stored(spark, RG.summarize(daily, valid), f"{out}/summary")


def forecast_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total forecast units per drug over the valid range requests; the ten largest."""
    valid = valid_ranges(spark, root)
    return RG.forecast_totals(RG.daily_forecast(valid), valid)


def market_positioning(spark: SparkSession, root: str) -> DataFrame:
    return RG.market_positioning(valid_ranges(spark, root))


def pricing_analysis(spark: SparkSession, root: str) -> DataFrame:
    return RG.pricing_analysis(valid_ranges(spark, root))


def promotion_assessment(spark: SparkSession, root: str) -> DataFrame:
    return RG.promotion_assessment(valid_ranges(spark, root))


def risk_factors(spark: SparkSession, root: str) -> DataFrame:
    return RG.risk_factors(valid_ranges(spark, root), DEFAULT_AS_OF)


def optimization_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return RG.optimization_suggestions(valid_ranges(spark, root))


def seasonal_insights(spark: SparkSession, root: str) -> DataFrame:
    return RG.seasonal_insights(valid_ranges(spark, root))


def request_insights(spark: SparkSession, root: str) -> DataFrame:
    """Insight bundle per valid range request, written next to the range summary."""
    out = output_dir(spark, "request_insights")
    return stored(spark, RG.request_insights(valid_ranges(spark, root), DEFAULT_AS_OF), f"{out}/insights")


# --------------------------------------------------------------------------- market requests


def market_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Market analysis per market request, one stored result per request."""
    result = MK.market_analytics(table(spark, root, "market_requests"))
    return stored(spark, result, f"{output_dir(spark, 'market_analytics')}/analytics")


def market_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return MK.market_opportunities(table(spark, root, "market_requests"), table(spark, root, "pharmacy_sales"))


def category_demand_patterns(spark: SparkSession, root: str) -> DataFrame:
    return MK.category_demand_patterns(table(spark, root, "market_requests"), table(spark, root, "pharmacy_sales"))


# --------------------------------------------------------------------------- batch uploads


def request_batch_parse(spark: SparkSession, root: str) -> DataFrame:
    """Records of every batch body; each batch's envelope status is written alongside."""
    batches = table(spark, root, "request_batches")
    stored(spark, envelope_status(batches), f"{output_dir(spark, 'request_batch_parse')}/envelopes")
    return parse_batches(batches)


def batch_validation(spark: SparkSession, root: str) -> DataFrame:
    return B.batch_validation(table(spark, root, "request_batches"), DEFAULT_AS_OF)


def request_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Point batches scored record by record; per-record predictions are written, batch outcomes returned."""
    batches = table(spark, root, "request_batches")
    scored = stored(spark, B.score_batch_records(batches, DEFAULT_AS_OF),
                    f"{output_dir(spark, 'request_batch_scoring')}/records")
    return B.batch_outcome(batches, scored)


def range_batch_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Range batches forecast record by record; per-batch totals are written alongside."""
    out = output_dir(spark, "range_batch_forecast")
    per_record = stored(spark, B.range_batch_forecast(table(spark, root, "request_batches"), DEFAULT_AS_OF),
                        f"{out}/records")
    stored(spark, B.range_batch_totals(per_record), f"{out}/batches")
    return per_record


# --------------------------------------------------------------------------- prediction log


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return ME.one_per_log_id(table(spark, root, "prediction_log"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of logged predictions per model."""
    return ME.regression_metrics(prediction_log(spark, root))


def segment_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Where deployed models go wrong: accuracy and bias per model, drug, pharmacy and season."""
    return ME.segment_accuracy(prediction_log(spark, root), table(spark, root, "prediction_targets"))


def residual_summary(spark: SparkSession, root: str) -> DataFrame:
    return ME.residual_summary(prediction_log(spark, root))


def metric_confidence(spark: SparkSession, root: str) -> DataFrame:
    return ME.metric_confidence(ME.regression_metrics(prediction_log(spark, root)))


def batch_prediction_stats(spark: SparkSession, root: str) -> DataFrame:
    return ME.batch_prediction_stats(prediction_log(spark, root))


def legacy_request_check(spark: SparkSession, root: str) -> DataFrame:
    """The legacy service's lenient check of point requests: pharmacy, province, drug and date given."""
    return RQ.legacy_check(points(spark, root))
