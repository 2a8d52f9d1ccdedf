from broadsheet import Analyzer, Corpus, QueryBatch, Search
from broadsheet.learning import subtopics
from tests.scaling.archive import ARCHIVE, N_TERMS
from tests.support.rows import articles, queries, collect_sorted_rows


def test_staged_row_size_is_bounded_and_clusters_are_independent_of_panel_size(
    spark, monkeypatch
):
    batch = QueryBatch.analyze(
        queries(spark, "w1", "w30 w90", "w50", "name7"), Analyzer()
    )
    search = Search(Corpus.analyze(articles(spark, *ARCHIVE), Analyzer()), batch)
    max_row_sizes = []
    original_stage = subtopics.stage

    def stage_and_record_row_size(df, label):
        staged_df = original_stage(df, label)
        max_row_sizes.append(
            staged_df.selectExpr("max(length(to_json(struct(*))))").first()[0]
        )
        return staged_df

    monkeypatch.setattr(subtopics, "BLOCK_HITS", 50)
    monkeypatch.setattr(subtopics, "stage", stage_and_record_row_size)
    baseline = collect_sorted_rows(subtopics.cluster_search_results(search))
    assert (
        len(baseline) == search.scores("exact").count()
        and max(max_row_sizes) < 100 * N_TERMS
    )
    monkeypatch.setattr(subtopics, "PANEL_ENTRIES", 2 * 5 * subtopics.NUM_SLOTS)
    assert [
        row[:2] + row[3:]
        for row in collect_sorted_rows(subtopics.cluster_search_results(search))
    ] == [row[:2] + row[3:] for row in baseline]
