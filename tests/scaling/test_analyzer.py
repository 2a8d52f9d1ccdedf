from broadsheet import Analyzer
from broadsheet.functions import analyzer


def test_large_batch_is_analyzed_in_chunks(spark, monkeypatch):
    original_term_counts = analyzer._term_counts

    def term_counts_with_size_limit(texts, *args, **kwargs):
        if texts.nbytes > 2 << 20:
            raise MemoryError(f"{texts.nbytes} bytes at once")
        return original_term_counts(texts, *args, **kwargs)

    monkeypatch.setattr(analyzer, "_term_counts", term_counts_with_size_limit)
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "repeat(concat('W', nullif(id, 1700), ' '), 400) text"
    )
    result_df = texts_df.select("id", Analyzer().counts("text").alias("own")).select(
        "id", "own.dl", "own.counts.term"
    )
    assert list(map(tuple, result_df.collect())) == [
        (n, 400, [f"w{n}"]) if n != 1700 else (n, 0, []) for n in range(3000)
    ]
