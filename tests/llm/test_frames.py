from collections import Counter

import pyarrow as pa

from stationcast import storage
from stationcast.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    bounded_sample,
    map_texts,
    stored,
    materialize_result,
)


def test_sample_is_bounded_deterministic_and_stratified(spark):
    df = spark.range(5000).selectExpr("id", "IF(id % 50 = 0, 'rare', 'common') AS kind")
    sample = bounded_sample(df, 100, ["id"], stratum="kind").collect()
    assert (
        sample
        == bounded_sample(df.repartition(7), 100, ["id"], stratum="kind").collect()
    )
    assert len(sample) <= 100
    assert min(Counter(row.kind for row in sample).values()) >= 35


def test_materialize_result_cleans_up_intermediate_data(spark, folder, monkeypatch):
    monkeypatch.setattr(storage, "_scratch_root", lambda session: folder.path)
    result_df = materialize_result(
        spark, lambda: stored(spark.range(5)).filter("id > 1")
    )
    assert len(folder.names()) == 1
    assert result_df.count() == 3


def test_map_texts_limits_batch_size_without_truncating_texts(spark):
    def measure_sizes(texts):
        return pa.array(
            [[len(text), texts.get_total_buffer_size()] for text in texts.to_pylist()]
        )

    spark.conf.unset(BATCH_BYTES_SETTING)
    for num_rows, length in [(200, BATCH_BYTES // 20), (3, 2 * BATCH_BYTES)]:
        texts_df = spark.range(num_rows, numPartitions=1).selectExpr(
            f"rpad(id, {length}, 'x') AS text"
        )
        sizes = [
            row[0]
            for row in texts_df.select(
                map_texts("text", measure_sizes, "array<long>")
            ).collect()
        ]
        assert [text_length for text_length, _ in sizes] == [length] * num_rows
        assert max(batch_bytes for _, batch_bytes in sizes) < 1.1 * BATCH_BYTES + length


def test_map_texts_preserves_configured_batch_size(spark, setting):
    setting(BATCH_BYTES_SETTING, "12345")
    map_texts("text", lambda texts: texts, "string")
    assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"
