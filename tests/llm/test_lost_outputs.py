"""Results must not change when some shuffle outputs are recomputed and the rest are reused."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dateline.llm import exchange, substring_dedup
from dateline.llm.minhash import without_near_duplicates
from dateline.llm.mixing import cycling_weights, plan_mix
from dateline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import crowded_rows, create_documents_df


def drop_half_of_shuffle_outputs(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering the shuffle output of every second map task."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().valuesIterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index in range(0, len(shuffle.mapStatuses()), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
        assert shuffle.numAvailableMapOutputs() <= len(shuffle.mapStatuses()) // 2
    tracker.incrementEpoch()


@pytest.mark.parametrize(
    "operator",
    [
        partial(remove_repeated_bytes, shard_bytes=6000),
        partial(substring_dedup.remove_repeated_windows, bucket_bytes=4000),
        lambda documents: plan_mix(
            documents, cycling_weights(5, 2, 1), total_share=1.5
        ),
        without_near_duplicates,
    ],
)
def test_recomputing_lost_shuffle_outputs_preserves_results(
    spark, monkeypatch, settings, operator
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(exchange, "combining_levels", lambda n_senders, limit: [3, 1])
    monkeypatch.setattr(substring_dedup, "_BATCH_BYTES", 5000)
    source = (F.col("doc_id") % 3).cast("string")
    documents = create_documents_df(spark, crowded_rows(150)).withColumn(
        "source", source
    )
    result = operator(documents.repartition(4, "doc_id"))

    expected = Counter(map(repr, result.collect()))
    drop_half_of_shuffle_outputs(spark)
    assert expected and Counter(map(repr, result.collect())) == expected
