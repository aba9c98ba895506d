"""Topic clustering of documents by their word vectors (Spark ML).

Word lists become hashed term-frequency vectors weighted by inverse
document frequency and scaled to unit length, so that Euclidean k-means
groups documents by cosine similarity.  Training and assignment run as
distributed Spark ML jobs; only the k cluster centres live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.storage import Materializer


def cluster_topics(
    docs: DataFrame, id_col: str, words_col: str, k: int = 8, seed: int = 7, features: int = 1 << 18
) -> DataFrame:
    """``<id_col>, topic`` for each document with at least one word (topics numbered from 0)."""
    # Training reads the words several times; they are written once so that texts are not cut again each time.
    data = Materializer(docs.sparkSession, "topic-words")(docs.select(id_col, F.col(words_col).alias("words")))
    data = data.filter(F.size("words") > 0)
    pipeline = Pipeline(
        stages=[
            StopWordsRemover(inputCol="words", outputCol="content"),
            HashingTF(inputCol="content", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=1),
            Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
            KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=30),
        ]
    )
    model = pipeline.fit(data)
    return model.transform(data).select(id_col, F.col("topic").cast("int").alias("topic"))
