"""Incremental daily updates of cluster centres from the topic, without retraining.

Each day's articles are assigned using the centres as of the start of that day. Each centre is then
updated to the cumulative mean of its assigned points, counting the saved centre as one point.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.dates import utc_day
from newsloom.operators import lloyd, messages
from newsloom.operators.joins import collect_bounded
from newsloom.operators.ranking import get_latest_per_key
from newsloom.operators.topic_model import TopicModel
from newsloom.session import create_dataframe, repartition_small_scan
from newsloom.sources.models import SavedModel
from newsloom.sources.tables import Table
from newsloom.sources.topics import Topic
from newsloom.streaming.consumer import Consumer, cached
from newsloom.streaming.running_table import IncrementalAggregateTable

DAILY_CENTRE_SCHEMA = "sent_day date, cluster_no int, n_messages bigint, weight bigint, centre array<double>"
MAX_DAYS_PER_BATCH = 36_600


@dataclass(frozen=True)
class _Day:
    """Cluster state for a full or partial day: centres, cumulative weights and daily counts."""

    day: date | None
    counts: np.ndarray
    weights: np.ndarray
    centres: np.ndarray

    @classmethod
    def of(cls, rows: list[Row]) -> "_Day":
        columns = zip(*((row.n_messages, row.weight, row.centre) for row in rows))
        return cls(rows[0].sent_day, *map(np.array, columns))

    def plus(self, day: date, totals: lloyd.ClusterTotals) -> "_Day":
        counts = totals.counts + (self.counts if day == self.day else 0)
        centres = totals.move(self.centres, self.weights)
        return _Day(day, counts, self.weights + totals.counts, centres)

    def rows(self) -> list[tuple]:
        clusters = zip(
            self.counts.tolist(), self.weights.tolist(), self.centres.tolist()
        )
        return [(self.day, i, *cluster) for i, cluster in enumerate(clusters)]


def daily_centres_table(path: str) -> IncrementalAggregateTable:
    """Return a table of article count, final weight and centre per cluster and non-empty UTC day."""

    def merge_centres(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["sent_day", "cluster_no"], ["weight"])

    return IncrementalAggregateTable(Table(path, DAILY_CENTRE_SCHEMA), merge_centres)


def follow_topic(
    spark: SparkSession,
    topic: Topic,
    models: SavedModel,
    history: IncrementalAggregateTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Maintain a `daily_centres_table`, initialised from the saved model.

    A batch may span multiple days or part of one. A late message that arrives after processing of
    a later day has begun is attributed to that later day.
    """
    model = models.load(spark)

    def compute_updates(records: DataFrame) -> DataFrame:
        previous_state, current_state = _get_last_two_days(
            history.read(records.sparkSession), model
        )
        effective_day = F.greatest(
            utc_day("sent_at"), F.lit(current_state.day).cast("date")
        )
        features = model.features(
            messages.articles(repartition_small_scan(records))
        ).select(
            effective_day.cast("string").alias("model"),
            vector_to_array("features").alias("features"),
        )
        rows = []
        with cached(features) as points:
            days = collect_bounded(
                points.select("model").distinct(), MAX_DAYS_PER_BATCH, "days"
            )
            for (day_key,) in sorted(days):
                if day_key != str(current_state.day):
                    previous_state = current_state
                daily_points = points.filter(F.col("model") == day_key)
                totals = lloyd.compute_cluster_totals(
                    daily_points, {day_key: previous_state.centres}
                )[day_key]
                current_state = current_state.plus(date.fromisoformat(day_key), totals)
                rows += current_state.rows()
        return create_dataframe(
            records.sparkSession, rows, DAILY_CENTRE_SCHEMA
        ).coalesce(1)

    stream = consumer.subscribe(spark, topic)
    return consumer.start(stream, lambda batch: history.update(batch, compute_updates))


def _get_last_two_days(history: DataFrame, model: TopicModel) -> tuple[_Day, _Day]:
    """Return the last two daily states, oldest first, using the saved model for missing ones."""
    k = len(model.centres)
    rows = history.orderBy(F.desc("sent_day"), "cluster_no").take(2 * k)
    initial_state = _Day(
        None, np.zeros(k, np.int64), np.ones(k, np.int64), np.array(model.centres)
    )
    current_state, previous_state = (
        _Day.of(day_rows) if day_rows else initial_state
        for day_rows in (rows[:k], rows[k:])
    )
    return previous_state, current_state
