import pyarrow as pa

from streamhealth.llm.hashing import map_texts


def test_arrow_batch_size_is_bounded(spark):
    df = spark.range(0, 2000, 1, 1).selectExpr("repeat('a ', 5000) AS text")
    lengths_df = map_texts(
        df, lambda texts: [[len(text) for text in texts]], "size long"
    )
    assert lengths_df.groupBy().sum().first()[0] == 20_000_000

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    assert (
        df.mapInArrow(measure_batch_sizes, "size long").groupBy().max().first()[0]
        < 5 << 20
    )
