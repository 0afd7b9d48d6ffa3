"""Monitor logged scores for drift as they arrive, years before loan outcomes are known."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lendloom.config import CALENDAR
from lendloom.functions.dates import quarter_label, utc_date
from lendloom.operators.drift import Baseline
from lendloom.operators.features import FeatureSet
from lendloom.operators.scores import filter_valid_scores
from lendloom.operators.tallies import BinEdges
from lendloom.runtime import create_small_df
from lendloom.streaming.base import StreamJob

SCORE_COLUMN = "p_champion"

_DRIFT_SCHEMA = "score_quarter string, n_scores bigint, psi double, verdict string"


class ScoreDriftStream(StreamJob):
    """Maintains the champion score's quarterly population stability index (PSI)."""

    def start(
        self,
        scores_df: DataFrame,
        history_df: DataFrame,
        monitor_from: date = CALENDAR.test_start,
    ) -> StreamingQuery:
        """Start monitoring scores against a fixed baseline.

        The first run saves the baseline, built from ``history_df`` rows before ``monitor_from``.
        """
        is_monitored = col("scored_at") >= lit(
            datetime.combine(monitor_from, time(), UTC)
        )
        baseline = self._baseline(
            filter_valid_scores(history_df.filter(~is_monitored), [SCORE_COLUMN])
        )
        monitored_df = filter_valid_scores(
            scores_df.filter(is_monitored).select("loan_id", "scored_at", SCORE_COLUMN),
            [SCORE_COLUMN],
        )
        with_quarter_df = monitored_df.withColumn(
            "score_quarter", quarter_label(utc_date("scored_at"))
        )

        def publish_drift(counts_df: DataFrame, _: int) -> None:
            stability_df = baseline.stability(counts_df, ["score_quarter"])
            drift_df = stability_df.selectExpr(
                "score_quarter", "n_values AS n_scores", "psi", "verdict"
            )
            with self._series("drift").publish() as release:
                release.write("drift", drift_df)

        writer = baseline.count_bins(
            with_quarter_df, ["score_quarter"]
        ).writeStream.outputMode("complete")
        return self._start(writer.foreachBatch(publish_drift))

    def drift(self) -> DataFrame:
        release = self._series("drift").find_latest()
        return (
            release.read("drift")
            if release
            else create_small_df(self.spark, [], _DRIFT_SCHEMA)
        )

    def _baseline(self, history_df: DataFrame) -> Baseline:
        features = FeatureSet(numeric=(SCORE_COLUMN,))
        baseline_releases = self._series("baseline")
        if not baseline_releases.find_latest():
            baseline = Baseline.freeze(history_df, features)
            with baseline_releases.publish() as release:
                release.write("counts", baseline.counts)
                release.write_report({"edges": baseline.cuts.edges})
        release = baseline_releases.latest()
        bin_edges = BinEdges(release.report()["edges"], upper_inclusive=False)
        return Baseline(features, bin_edges, release.read("counts"))
