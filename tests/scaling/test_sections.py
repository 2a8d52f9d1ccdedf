import pytest

from broadsheet import Analyzer
from broadsheet.functions.text import section
from broadsheet.learning.sections import SectionModel
from broadsheet.operators import skew
from broadsheet.operators.corpus import count_terms
from broadsheet.staging import checkpoint_and_measure
from tests.scaling.archive import ARCHIVE, N_POSTINGS
from tests.support.plans import record_shuffled_fact_counts
from tests.support.rows import articles, collect_sorted_rows, table


def test_model_too_large_to_broadcast_shuffles_only_rare_terms(
    spark, tmp_path, configure, monkeypatch
):
    documents_df = count_terms(
        articles(spark, *ARCHIVE), Analyzer(), carry=[section().alias("section")]
    ).checkpoint()
    model = SectionModel.fit(documents_df, Analyzer(), tmp_path)
    expected = collect_sorted_rows(model.predict_held_out(documents_df))
    shuffled_counts = record_shuffled_fact_counts(monkeypatch)
    configure("spark.broadsheet.broadcastBytes", 40_000)
    assert collect_sorted_rows(model.predict_held_out(documents_df)) == expected
    assert 0 < sum(shuffled_counts) < N_POSTINGS / 10


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiered_join_matches_standard_join(spark, configure, how):
    configure("spark.broadsheet.broadcastBytes", 110)
    facts_df = table(spark, "key string", zip(["hot", "hot", "rare", "unknown", None]))
    lookup_rows = [("hot", 9, 1), ("hot", 9, 2), (None, 9, 3), ("rare", None, 4)]
    lookup_df = table(spark, "key string, uses int, n int", lookup_rows)
    joined_df = skew.tiered_join(
        facts_df, checkpoint_and_measure(lookup_df), ["key"], "uses", how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
