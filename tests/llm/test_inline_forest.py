import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, floor, get, rand

from pagetide.llm.inline_forest import InlineForest
from pagetide.runtime.scratch import Snapshot
from tests.helpers import collect_rows


def test_inline_expression_matches_mllib_probabilities(spark):
    # Collecting snapshot metrics must leave the session usable by MLlib.
    Snapshot(spark.range(1)).discard()
    values = array(rand(1), rand(2), floor(rand(3) * 3)).alias("values")
    label = (get("values", 0) * get("values", 2) > rand(4)).cast("double")
    df = spark.range(600).select("id", values).withColumn("label", label)
    df = df.withColumn("features", array_to_vector("values"))
    model = RandomForestClassifier(numTrees=7, maxDepth=6, seed=0).fit(
        df.filter("id < 300")
    )

    inline_probability = InlineForest.of(spark, model).probability(col("values"))
    comparison_df = model.transform(df).select(
        inline_probability.alias("ours"), vector_to_array("probability")[1]
    )
    actual, expected = zip(*collect_rows(comparison_df), strict=True)
    assert actual == pytest.approx(expected) and len(set(expected)) > 20
