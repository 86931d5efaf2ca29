"""Language identification with a byte-level CNN trained on labelled documents."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal
from newsloom.llm.batches import (
    as_bytes,
    map_texts,
    lengths_to_offsets,
    parent_row_indices,
    positions_in_row,
)
from newsloom.llm.byte_cnn import PADDING, ByteNetwork, extract_windows
from newsloom.llm.documents import null_to_empty, deterministic_uniform
from newsloom.operators.joins import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
# Inference batch size, small enough to keep the working set in the CPU cache.
WINDOWS_PER_STEP = 32
# Oversampling margin on the rank cutoff, so no language is left unsampled by chance.
_SPARE_TURNS = 30
_IS_LETTER_BYTE = np.array(
    [s < PADDING and (s > 127 or chr(s).isalpha()) for s in range(257)]
)


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters.

    Training uses a sample of at most `max_windows` windows, roughly balanced across languages, with
    at most `windows_per_document` per text. Inference uses every window of every text.
    """

    stride: int = 64
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    n_dimensions: int = 8
    max_windows: int = 50_000
    windows_per_document: int = 8
    n_steps: int = 500
    batch_size: int = 64
    seed: int = 0

    @property
    def window_length(self) -> int:
        """The stride plus just enough overlap for the widest filter to see each byte n-gram once."""
        return self.stride + max(self.widths) - 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels."""

    languages: list[str]
    network: ByteNetwork
    settings: LanguageSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageModel":
        """Train on `text` and `lang`, skipping rows with no label or no letters.

        The model depends only on the texts, labels and seed, not on ids or row order.
        """
        train_df = docs.filter(F.isnotnull("lang") & has_letter("text")).select(
            "lang", "text"
        )
        counts_df = train_df.groupBy("lang").agg(F.approx_count_distinct("text"))
        lang_counts = dict(
            sorted(collect_bounded(counts_df, MAX_LANGUAGES, "languages"))
        )
        shape = (
            settings.widths,
            settings.filters_per_width,
            settings.n_dimensions,
            len(lang_counts),
        )
        network = ByteNetwork.untrained(*shape, settings.seed)
        if lang_counts:
            sample = _sample_windows(train_df, lang_counts, settings)
            data, offsets = as_bytes(sample["window"].combine_chunks())
            windows = extract_windows(
                data, offsets[:-1], offsets[1:], settings.window_length
            )
            labels = sample["label"].to_numpy()
            network.train(
                windows, labels, settings.n_steps, settings.batch_size, settings.seed
            )
        return cls(list(lang_counts), network, settings)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and `score`, its mean probability over the text's windows.

        Only `text` is read. If it is null or has no letters, or the model has no languages, the
        result is `und` with a score of 0. Ties are broken alphabetically by language.
        """
        return docs.withColumns(self._prediction())

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of `languages` (default: any) with at least `min_score`.

        Columns are unchanged. Null texts and texts without letters are always dropped. A model with
        no languages keeps all other rows.
        """
        if not self.languages:
            return docs.filter(has_letter("text"))
        predicted = self._prediction()
        is_allowed = predicted["lang_pred"].isin(
            *self.languages if languages is None else languages
        )
        return docs.filter(is_allowed & (predicted["score"] >= min_score))

    def _prediction(self) -> dict[str, Column]:
        if not self.languages:
            return {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        prediction = map_texts(
            "text", self._best, "struct<lang: string, score: double>"
        )
        return {
            "lang_pred": F.when(has_letter("text"), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(has_letter("text"), prediction["score"]).otherwise(0.0),
        }

    def _best(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its score for each text.

        Windows are weighted by letter count so that tables and numbers do not dilute the result.
        """
        data, offsets = as_bytes(texts)
        window_offsets = lengths_to_offsets(
            -(-np.diff(offsets) // self.settings.stride)
        )
        rows = parent_row_indices(window_offsets)
        starts = offsets[rows] + positions_in_row(window_offsets) * self.settings.stride
        votes = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(rows), WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + WINDOWS_PER_STEP)
            ends = offsets[rows[batch] + 1]
            windows = extract_windows(
                data, starts[batch], ends, self.settings.window_length
            )
            n_letters = _IS_LETTER_BYTE.take(windows).sum(axis=1, keepdims=True)
            np.add.at(
                votes, rows[batch], self.network.probabilities(windows) * n_letters
            )
        predictions = pa.array(self.languages).take(votes.argmax(axis=1))
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang", "score"]
        )


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a Unicode letter; false for null."""
    return null_to_empty(text).rlike(r"\p{L}")


def _sample_windows(
    docs: DataFrame, lang_counts: dict[str, int], settings: LanguageSettings
) -> pa.Table:
    """Collect distinct `(label, window)` rows from evenly spaced offsets in hash-sampled texts."""
    label = (
        F.array_position(
            nested_literal(list(lang_counts), "array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    # Approximate each text's rank in a random ordering of its language's distinct texts.
    n_texts = nested_literal(list(lang_counts.values()), "array<long>")[label]
    rank = deterministic_uniform(F.lit(settings.seed), "text") * n_texts
    ranked = docs.select(
        label.alias("label"), rank.alias("turn"), F.col("text").cast("binary")
    )
    sampled = ranked.filter(
        F.col("turn") <= settings.max_windows / len(lang_counts) + _SPARE_TURNS
    )

    n_windows = F.ceil(F.length("text") / settings.stride)
    step = (
        F.ceil(n_windows / settings.windows_per_document).cast("int") * settings.stride
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.length("text"), step),
        lambda start: F.substring("text", start, settings.window_length),
    )
    distinct_windows = sampled.select(
        "turn", "label", F.explode(windows).alias("window")
    ).distinct()
    return (
        distinct_windows.orderBy("turn", "label", "window")
        .limit(settings.max_windows)
        .toArrow()
    )
