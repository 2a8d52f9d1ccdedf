import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from broadsheet import Analyzer, Corpus
from broadsheet.learning import topics
from tests.scaling.archive import ARCHIVE
from tests.support.rows import articles


def test_every_stage_has_fewer_tasks_than_topics(spark):
    corpus = Corpus.analyze(articles(spark, *ARCHIVE), Analyzer())
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert len(topics.Topics.fit(corpus, 200, max_passes=2).centres) == 200
    stage_ids = {
        stage_id
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < 200
    )


def test_kmeans_centroids_match_mllib(spark):
    points_df = (
        spark.range(2000)
        .selectExpr("array(float(rand(1)), float(rand(2)), float(rand(3))) vector")
        .checkpoint()
    )
    features_df = points_df.select(array_to_vector(points_df.vector).alias("features"))
    expected = (
        KMeans(k=9, tol=0.02, maxIter=30, seed=topics.SEED)
        .fit(features_df)
        .clusterCenters()
    )
    assert np.allclose(topics.fit_kmeans(points_df, 9, 0.02, 30), expected, atol=1e-9)
