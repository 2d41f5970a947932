"""Streaming jobs that score requests, refresh forecasts and join forecasts to actuals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.dates import quarter_start
from barloom.functions.documents import with_column_evaluated_once
from barloom.functions.numbers import finite_or_null
from barloom.jobs.inference import RequestLedger, is_readable
from barloom.operators.cleaning import deduplicate_by_first_arrival
from barloom.operators.forecasting import forecast_tickers
from barloom.operators.joins import salted_join
from barloom.operators.responses import explode_logged_records, parse_logged_responses
from barloom.session import cached, checkpoint_dataframe
from barloom.settings import SERVING_DAYS
from barloom.sources.revised import RevisedTable
from barloom.sources.store import Batch
from barloom.streaming.bars import is_timely
from barloom.streaming.runner import StreamJob
from barloom.workspace import Workspace

_TICKER_BUCKETS = 8


class RequestScorer(StreamJob):
    """Scores requests from request files, deduplicating by request ID and keeping the first.

    A retry can arrive at any time, so the deduplication state never expires.
    """

    name = "requests"

    def __init__(self, workspace: Workspace, bars: DataFrame, bundles: DataFrame):
        super().__init__(workspace)
        self._bars, self._bundles = bars, bundles
        self.ledger = RequestLedger(workspace)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the input lines with the lowest request number seen so far for each of their IDs."""
        # Spark detects corrupt records only from the fields it parses, so both branches read them all.
        lines = with_column_evaluated_once(stream, "line", F.struct("*")).select(
            "line.*"
        )
        first_seen = (
            lines.filter(is_readable() & _has_request_id())
            .groupBy("request_id")
            .min("request_no")
        )
        first_seen = first_seen.select(F.col("min(request_no)").alias("first_no"))
        return lines.unionByName(first_seen, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, token: Batch) -> None:
        """Score the first request for each ID, plus all requests without an ID."""
        # Spark commits streaming state only when the stateful operator's output is consumed.
        batch.count()
        first_seen = batch.select(F.col("first_no").alias("request_no")).dropna()
        lines = batch.filter(F.isnull("first_no")).drop("first_no")
        requests = self.ledger.set_unreadable_aside(lines, token)
        to_score = requests.join(first_seen, "request_no", "semi").unionByName(
            requests.filter(~_has_request_id())
        )
        self.ledger.answer(to_score, self._bars, self._bundles, token)


class LatestForecasts(StreamJob):
    """Maintains each ticker's latest forecast. Bars must arrive in feed order, however late."""

    name = "latest_forecasts"

    def __init__(self, workspace: Workspace, bundles: DataFrame):
        super().__init__(workspace)
        self._bundles = bundles

    @property
    def table(self) -> RevisedTable:
        """The forecast table, with one row per ticker and step."""
        return self.own_revised_table("forecasts", ["ticker"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select only the close price and the columns that identify a bar."""
        return stream.select("ticker", "bar_date", "bar_id", "close_price")

    def write_batch(self, batch: DataFrame, token: Batch) -> None:
        """Advance the serving window, then upsert or delete forecasts for the batch's tickers."""
        bucket = F.pmod(F.xxhash64("ticker"), _TICKER_BUCKETS)
        recent_bars = self.own_revised_table("recent_bars", ["ticker"], bucket)
        window_bars = checkpoint_dataframe(
            _get_serving_window_bars(recent_bars.matching(batch).unionByName(batch))
        )
        recent_bars.revise(window_bars, token=token)
        valid_bars = window_bars.dropna(subset="close_price")
        forecasts = forecast_tickers(valid_bars, self._bundles).select(
            "ticker",
            "step",
            "anchor_date",
            "forecast_date",
            "predicted_return",
            "predicted_close",
        )
        self.table.revise(forecasts, batch.select("ticker").distinct(), token)


class ForecastOutcomes(StreamJob):
    """Joins forecasts from logged responses to on-time bars by ticker and date.

    A forecast is written immediately and updated when its bar arrives, and either side may lag
    indefinitely. A stream-stream join supports neither, so both sides are persisted in tables.
    Closes are append-only and deduplicated at join time, keeping the first per ticker and date.
    """

    name = "outcomes"
    _DAY = ("forecast_date", "ticker")
    _FORECAST = ("response_no", "step", "ticker", "forecast_date", "predicted_close")

    @property
    def table(self) -> RevisedTable:
        """The outcome table, with one row per response and step."""
        key = ["forecast_date", "response_no", "step"]
        return self.own_revised_table("pairs", key, quarter_start("forecast_date"))

    def prepare(self, responses: DataFrame, bars: DataFrame) -> DataFrame:
        """Union both streams so that they share a single checkpoint."""
        closes = bars.filter(
            is_timely() & finite_or_null("close_price").isNotNull()
        ).select(
            "ticker",
            F.col("bar_date").alias("forecast_date"),
            "bar_id",
            F.col("close_price").alias("actual_close"),
        )
        return responses.unionByName(closes, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, token: Batch) -> None:
        """Append the new closes, then upsert outcomes for new and affected forecasts."""
        closes = batch.dropna(subset="bar_id").select(
            *self._DAY, "bar_id", "actual_close"
        )
        actuals_table = self.own_table("actuals", quarter_start("forecast_date"))
        actuals_table.append(closes, token)

        with cached(self._forecasts_to_pair(batch, closes)) as forecasts:
            stored_closes = actuals_table.read(actuals_table.partitions_of(forecasts))
            actuals = self._first_closes(
                _filter_to_forecast_dates(forecasts, stored_closes)
            )
            outcomes = salted_join(
                forecasts, actuals, self._DAY, "left", row_id="response_no"
            ).select(
                *self._FORECAST,
                "actual_close",
                (F.col("predicted_close") - F.col("actual_close")).alias("close_error"),
            )
            self.table.revise(outcomes, token=token)

    def _first_closes(self, closes: DataFrame) -> DataFrame:
        return closes.groupBy(*self._DAY).agg(
            F.min("bar_id").alias("bar_id"),
            F.min_by("actual_close", "bar_id").alias("actual_close"),
        )

    def _forecasts_to_pair(self, batch: DataFrame, closes: DataFrame) -> DataFrame:
        responses = batch.dropna(subset="response_no").select("response_no", "body")
        new_forecasts = (
            explode_logged_records(parse_logged_responses(responses), "forecast")
            .select("response_no", "record_no", "ticker", "record_date", "close_price")
            .toDF(*self._FORECAST)
            .dropna(subset=list(self._DAY))
        )
        stored_df = self.table.read_or_empty(
            new_forecasts.schema, self.table.partitions_of(closes)
        )
        close_keys = (
            _filter_to_forecast_dates(stored_df, closes).select(*self._DAY).distinct()
        )
        affected_df = salted_join(
            stored_df, close_keys, self._DAY, "semi", row_id="response_no"
        )
        return (
            affected_df.select(*self._FORECAST)
            .union(new_forecasts)
            .dropDuplicates(["response_no", "step"])
        )


def _filter_to_forecast_dates(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Filter closes to the forecast dates before a shuffle. Dates are few enough to broadcast."""
    dates = forecasts.select("forecast_date").distinct()
    return closes.join(F.broadcast(dates), "forecast_date", "semi")


def _has_request_id() -> Column:
    return F.ifnull(F.col("request_id"), F.lit("")) != ""


def _get_serving_window_bars(bars: DataFrame) -> DataFrame:
    """Return deduplicated bars in or after the serving window ending at the last non-null close."""
    close_date = F.when(F.col("close_price").isNotNull(), F.col("bar_date"))
    age_days = F.datediff(
        F.max(close_date).over(Window.partitionBy("ticker")), "bar_date"
    )
    bars_with_age = deduplicate_by_first_arrival(bars).withColumn(
        "age", F.zeroifnull(age_days)
    )
    return bars_with_age.filter(F.col("age") < SERVING_DAYS).select(*bars.columns)
