"""The topic model as an MLlib `Pipeline`, for users who insert stages or exchange MLlib models."""

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IDFModel,
    Normalizer,
    StopWordsRemover,
    Tokenizer,
)

from newsloom.operators.hashing import Hashing
from newsloom.operators.kmeans import KMeansSettings
from newsloom.operators.topic_model import TopicModel

_FITTED_STAGE_TYPES = [
    Tokenizer,
    StopWordsRemover,
    HashingTF,
    IDFModel,
    Normalizer,
    KMeansModel,
]


def build_topic_stages(
    hashing: Hashing, settings: KMeansSettings
) -> list[Estimator | Transformer]:
    """Build the pipeline stages that map normalised `article` text to `prediction`.

    See `corpus.normalise_articles` for the expected input.
    """
    return [
        Tokenizer(inputCol="article", outputCol="tokens"),
        StopWordsRemover(
            inputCol="tokens",
            outputCol="kept",
            stopWords=list(hashing.dropped_tokens),
            caseSensitive=True,
        ),
        HashingTF(inputCol="kept", outputCol="counts", numFeatures=hashing.n_buckets),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        settings.estimator(),
    ]


def from_fitted_stages(pipeline_model: PipelineModel) -> TopicModel:
    """Convert a fitted pipeline with exactly the expected stages to an equivalent `TopicModel`."""
    if [type(stage) for stage in pipeline_model.stages] != _FITTED_STAGE_TYPES:
        expected = ", ".join(stage.__name__ for stage in _FITTED_STAGE_TYPES)
        raise ValueError(f"expected a pipeline of {expected}")
    _, remover, hasher, idf, normaliser, kmeans = pipeline_model.stages
    if (
        hasher.getBinary()
        or normaliser.getP() != 2
        or kmeans.getDistanceMeasure() != "euclidean"
    ):
        raise ValueError(
            "expected plain counts, unit Euclidean length and Euclidean k-means"
        )

    stop_words = {
        w if remover.getCaseSensitive() else w.lower() for w in remover.getStopWords()
    }
    hashing = Hashing(
        tuple(sorted(stop_words - {""})), hasher.getNumFeatures(), "" not in stop_words
    )
    centres = [centre.tolist() for centre in kmeans.clusterCenters()]
    return TopicModel(hashing, idf.idf.toArray().tolist(), centres)
