"""Topic model persistence: a table with one row per model, or a pipeline in MLlib's format."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.dates import micros_to_datetime
from newsloom.operators.hashing import Hashing
from newsloom.operators.ml_stages import from_fitted_stages
from newsloom.operators.topic_model import TopicModel
from newsloom.session import create_dataframe
from newsloom.sources import files
from newsloom.sources.tables import Table

# A model (`None` before the first version) and its inclusive validity interval in microseconds.
ModelSpan = tuple[TopicModel | None, int, int]

MODELS_PER_PAGE = 100


@dataclass(frozen=True)
class ModelStore:
    """A table of model versions in which the latest version is the active one.

    `stop_words` is the fallback for models saved without their own. Saving a model replaces all
    earlier versions, unless `keep_earlier` retains them for late messages. A model is effective
    from its save time, or from `in_force_from` if set, but never before an earlier version.
    """

    path: str
    stop_words: Sequence[str] = ()
    keep_earlier: bool = False
    in_force_from: datetime | None = None

    @property
    def table(self) -> Table:
        """The table of saved models."""
        return Table(self.path, schemas.TOPIC_MODEL_SCHEMA)

    def load(self, spark: SparkSession) -> TopicModel:
        """Load the latest model by `saved_at`, breaking ties by `model_id`."""
        latest_models = self.load_newest(spark, 1)
        if not latest_models:
            raise LookupError(f"no model is saved at {self.path}")
        return latest_models[0]

    def load_newest(self, spark: SparkSession, n: int) -> list[TopicModel]:
        """Load up to `n` models, latest first."""
        return [self._model_of(row) for row in self.newest(spark, n).collect()]

    def newest(self, spark: SparkSession, n: int) -> DataFrame:
        """Return the rows of the `n` latest models."""
        return (
            self.table.read(spark)
            .orderBy(F.desc("saved_at"), F.desc("model_id"))
            .limit(n)
        )

    def has_model_since(self, spark: SparkSession, since: datetime) -> bool:
        """Return whether any model became effective at or after `since`."""
        models_df = self.table.create(spark).read(spark)
        return not models_df.filter(F.col("saved_at") >= F.lit(since)).isEmpty()

    def in_force(
        self, spark: SparkSession, start_us: int, end_us: int
    ) -> Iterator[ModelSpan]:
        """Split an inclusive range of epoch microseconds into one interval per active model.

        Loading is paginated, so there is no limit on the number of models.
        """
        models_df = self.table.read(spark).withColumn("at", F.unix_micros("saved_at"))
        sorted_df = models_df.orderBy(F.desc("at"), F.desc("model_id"))
        while end_us >= start_us:
            page_df = sorted_df.filter(F.col("at").between(start_us + 1, end_us)).limit(
                MODELS_PER_PAGE
            )
            initial_df = sorted_df.filter(F.col("at") <= start_us).limit(1)
            rows = sorted(
                page_df.union(initial_df).collect(),
                key=lambda row: (-row.at, -row.model_id),
            )
            if not rows:
                yield None, start_us, end_us
                return
            for row in rows[:MODELS_PER_PAGE]:
                if row.at <= end_us:
                    yield self._model_of(row), max(row.at, start_us), end_us
                    end_us = row.at - 1

    def save(self, spark: SparkSession, model: TopicModel) -> None:
        """Save and activate a model. On failure, the previous model remains active."""
        model_df = self._next_row(spark, model)
        if self.keep_earlier:
            self.table.append(model_df)
        else:
            self.table.replace(model_df)

    def _model_of(self, row: Row) -> TopicModel:
        stop_words = self.stop_words if row.stop_words is None else row.stop_words
        vectoriser = Hashing(
            tuple(stop_words), len(row.idf), row.keep_empty_tokens is not False
        )
        return TopicModel(vectoriser, row.idf, row.centres, row.model_id)

    def _next_row(self, spark: SparkSession, model: TopicModel) -> DataFrame:
        """Build a row that sorts after all saved models, even with clock skew between jobs."""
        max_id = max_saved_us = None
        files.commit_pending_replacement(spark, self.path)
        if files.exists(spark, self.path):
            max_aggs = F.max("model_id"), F.unix_micros(F.max("saved_at"))
            max_id, max_saved_us = self.table.read(spark).agg(*max_aggs).first()
        saved_at = self.in_force_from or datetime.now(UTC)
        if max_saved_us is not None:
            saved_at = max(saved_at, micros_to_datetime(max_saved_us))
        token_settings = model.hashing.stop_words, model.hashing.keep_empty_tokens
        row = (max_id or 0) + 1, saved_at, model.idf, model.centres, *token_settings
        return create_dataframe(spark, [row], schemas.TOPIC_MODEL_SCHEMA)


@dataclass(frozen=True)
class PipelineStore:
    """A fitted MLlib pipeline stored at `path` by this or any other Spark application."""

    path: str

    def load(self, spark: SparkSession) -> TopicModel:
        """Load a pipeline with the standard stages as a `TopicModel` for scoring and reporting."""
        return from_fitted_stages(self.load_pipeline(spark))

    def load_pipeline(self, spark: SparkSession) -> PipelineModel:
        """Load the raw `PipelineModel`, regardless of its stages."""
        return PipelineModel.read().session(spark).load(self.path)

    def save_pipeline(self, spark: SparkSession, pipeline_model: PipelineModel) -> None:
        """Overwrite the saved pipeline. On failure, the previous one can still be loaded."""
        files.replace(spark, self.path, pipeline_model.write().session(spark).save)


SavedModel = ModelStore | PipelineStore
