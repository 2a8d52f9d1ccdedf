import pyarrow.parquet as pq

from broadsheet import Analyzer, Corpus
from broadsheet.operators import index as index_module
from broadsheet.operators.index import InvertedIndex
from tests.scaling.archive import ARCHIVE
from tests.support.rows import articles, collect_sorted_rows


def test_large_index_splits_buckets_into_small_compressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(index_module, "_POSTINGS_PER_FILE", 500)
    articles_df = articles(spark, *ARCHIVE)
    columns = ("term", "docid", "tf", "positions", "dl")
    index = InvertedIndex.build(articles_df, Analyzer(), tmp_path)
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("*/postings/*/*.parquet")
    ]
    assert (
        len(index.postings(["w30"]).inputFiles()) == 4
        and max(metadata.num_rows for metadata in file_metadata) < 1000
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
    expected_corpus = Corpus.analyze(articles_df, Analyzer(), positions=True)
    assert collect_sorted_rows(index.postings(), *columns) == collect_sorted_rows(
        expected_corpus.postings, *columns
    )
