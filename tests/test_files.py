import json
from pathlib import Path

import pytest

from broadsheet import (
    InvalidCorpusError,
    cli,
    read_articles,
    read_queries,
    write_rankings,
)
from broadsheet.plans import ranking
from broadsheet.plans.file_search import SearchRun, search_files_to_reports
from broadsheet.sources.files import flatten_contents, parse_articles
from broadsheet.sources.reports import read_reports, render_rankings
from tests.support.rows import article, articles, collect_sorted_rows, table

RESULTS_SCHEMA = "query string, rank int, docid string, score double, title string"

# Synthetic, deliberately malformed input lines.
MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "[]",
    '[{"id":"a"}]',
    '"text"',
    "7",
    "timed out",
    '{"id":"a"',
    '{"id":"a"} trailing',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"},{"published_date":1}]}',
    '{"id":"a"}}',
    '{"id":"a",}',
    "{'id':'a'}",
    '{"title":NaN}',
    '{"published_date":"12"}',
    '{"published_date":""}',
    '{"published_date":1.5}',
    '{"published_date":true}',
    '{"published_date":9223372036854775808}',
    '{"contents":"see attachment"}',
    '{"contents":""}',
    '{"contents":{"content":"x"}}',
    '{"contents":["x"]}',
    '{"contents":[1]}',
    '{"contents":[[]]}',
    '{"contents":[1.5]}',
    '{1.5:"a"}',
    '{"id":01.5}',
    '{"id":1.}',
    '{"id":1.5.5}',
]


def parse(spark, *lines):
    return parse_articles(
        table(spark, "line string", [(line,) for line in lines]), "line"
    )


def list_report_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*.txt"))


@pytest.fixture
def inputs(tmp_path):
    corpus = [
        article("a", "Rain in the north", "rain and wind"),
        article("b", None, "more rain today"),
    ]
    corpus += [
        article("c", "Sun"),
        *(article(f"filler{n}", "Markets close higher again today") for n in range(9)),
    ]
    (tmp_path / "corpus.json").write_text(
        "".join(json.dumps(row) + "\n" for row in corpus)
    )
    (tmp_path / "queries.txt").write_text("heavy rain\nsnow\n")
    return (
        str(tmp_path / "queries.txt"),
        str(tmp_path / "corpus.json"),
        str(tmp_path / "runs"),
    )


def test_reads_query_lines_verbatim(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes('a b\r\n\n a b\n"é"\n'.encode())
    (tmp_path / "two.txt").write_text("a b")
    assert collect_sorted_rows(read_queries(spark, str(tmp_path))) == [
        ("", 1),
        (" a b", 1),
        ('"é"', 1),
        ("a b", 2),
    ]


def test_drops_malformed_lines(spark):
    lines = table(
        spark,
        "line string, copy string",
        [(line, line) for line in [*MALFORMED_LINES, None]],
    )
    assert collect_sorted_rows(parse_articles(lines, "line"), "copy") == []


def test_parses_valid_edge_case_lines(spark):
    blocks = (
        '[null,{"content":["a",{"b":1}],"imageHeight":480,"role":true,"credit":"x"},{}]'
    )
    line = f' {{"edition":{{"id":2}},"contents":{blocks},"ID":"no","title":"\\u00e9\\ud83d\\udcf0","id":12}} '
    parsed = flatten_contents(
        parse(spark, line, "{}", '{"published_date":-5,"contents":[]}')
    )
    assert collect_sorted_rows(
        parsed, "id", "title", "published_date", "contents_json"
    ) == [
        (None, None, -5, "[]"),
        (None, None, 0, None),
        (
            "12",
            "é📰",
            0,
            r'[null,{"content":"[\"a\",{\"b\":1}]","imageHeight":"480","role":"true"},{}]',
        ),
    ]


def test_preserves_numeric_literals_in_string_fields(spark):
    numbers = [
        "12345678901234567890.123",
        "1e400",
        "1.10",
        "1.1",
        "-0",
        "-0.0",
        "-2E+3",
        "0.0",
        "1" * 40,
    ]
    lines = [
        f'{{"title":"a\\":1.50,","id": {n} ,"published_date": -0,'
        f'"contents":[null,{{"content":[{n},{{"x":{n}}},"1.0"]}}]}}'
        for n in numbers
    ]
    actual = collect_sorted_rows(
        parse(spark, *lines), "id", "title", "published_date", "contents.content"
    )
    assert actual == sorted(
        (n, 'a":1.50,', 0, [None, f'[{n},{{"x":{n}}},"1.0"]']) for n in numbers
    )


def test_contents_json_uses_minimal_escaping(spark):
    flattened = flatten_contents(articles(spark, article("a", "", 'é/"\\\n\x1f\x7f')))
    assert (
        flattened.first().contents_json
        == '[{"content":"é/\\"\\\\\\n\\u001F\x7f","subtype":"paragraph"}]'
    )


def test_malformed_line_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "corpus.json").write_text('{"id":"a"}\n{"id":"b\n')
    assert collect_sorted_rows(
        read_articles(spark, str(tmp_path), strict=False), "id"
    ) == [("a",)]
    with pytest.raises(Exception, match="malformed article line"):
        read_articles(spark, str(tmp_path)).count()


def test_renders_expected_report_format(spark):
    hits = [(3, "c", 4.8e-10, ""), (1, "a", 2.5, "T é"), (2, "b", 1.0, None)]
    results = table(spark, RESULTS_SCHEMA, [("q %s", *hit) for hit in hits])
    assert collect_sorted_rows(render_rankings(results)) == [
        ("q %s", 3, "q %s\n  1:a 2.5 T é\n  2:b 1.0 null\n  3:c 4.8E-10 \n")
    ]


def test_rendered_reports_match_default_search_results(spark, folder, oracle):
    reports = {
        row.query: row for row in ranking.render_rankings(spark, folder).collect()
    }
    hits = oracle.rows("rank_documents")
    assert sum(row.n_hits for row in reports.values()) == len(hits)
    for hit in hits:
        lines = reports[hit["query"]].report.split("\n")
        prefix, score, title = lines[hit["rank"]].removeprefix("  ").split(" ", 2)
        assert (lines[0], prefix, lines[-1]) == (
            hit["query"],
            f"{hit['rank']}:{hit['docid']}",
            "",
        )
        assert (float(score), title) == (
            pytest.approx(hit["score"]),
            "null" if hit["title"] is None else hit["title"],
        )


def test_writes_one_file_per_query_within_output_directory(spark, tmp_path):
    query_texts = [
        "a b",
        "a_b",
        "a/b",
        "../../up",
        "..",
        "_hidden",
        ".x",
        "50%?*",
        "é 📰",
        "a=b:c",
    ]
    query_texts += ["long " * 200, "long " * 201]
    results = table(
        spark,
        RESULTS_SCHEMA,
        [(text, 1, "id 1", 1e-7, "two\nlines ") for text in query_texts],
    )
    path = tmp_path / "deep" / "er" / "reports"
    write_rankings(results, str(path))
    assert list_report_files(tmp_path) == list_report_files(path)
    written = sorted(
        file.read_text(encoding="utf-8") for file in list_report_files(path)
    )
    assert written == sorted(
        f"{text}\n  1:id 1 1.0E-7 two\nlines \n" for text in query_texts
    )
    assert len(list_report_files(path / "report=a_b")) == 2
    assert collect_sorted_rows(
        read_reports(spark, str(path)).drop("report_name")
    ) == collect_sorted_rows(results)
    with pytest.raises(FileExistsError, match="already exists"):
        write_rankings(results, str(path))


def test_titles_and_ids_resembling_hit_lines_round_trip(spark, tmp_path):
    titles = ["Scores\n  1:Leeds 2.5 points", "x\n  99999999999:a 1.0 b", "", "📰\r\n"]
    results = table(
        spark,
        RESULTS_SCHEMA,
        [("q", n, f"a 1.5 {n}", 20.0 - n, titles[n % 4]) for n in range(1, 13)],
    )
    write_rankings(results, f"{tmp_path}/reports")
    assert collect_sorted_rows(
        read_reports(spark, f"{tmp_path}/reports").drop("report_name")
    ) == collect_sorted_rows(results)


def test_each_run_writes_reports_and_statistics_to_new_directory(spark, inputs, capsys):
    first_run = search_files_to_reports(spark, *inputs)
    original_reports = {
        file: file.read_bytes() for file in list_report_files(first_run.folder)
    }
    assert collect_sorted_rows(
        first_run.hits(), "report_name", "docid", "title_text"
    ) == [
        ("heavy_rain", "a", "Rain in the north"),
        ("heavy_rain", "b", "null"),
    ]
    assert collect_sorted_rows(
        first_run.corpus_stats(), "n_docs", "total_terms", "avgdl"
    ) == [(12, 43, 3)]
    assert collect_sorted_rows(first_run.term_counts()) == [("rain", 3, 1, 3)]

    cli.main(["search", *inputs, "--results", "1"])
    second_run = SearchRun(spark, capsys.readouterr().out.split()[-1])
    assert second_run.folder != first_run.folder and second_run.hits().count() == 1
    assert {
        file: file.read_bytes() for file in list_report_files(first_run.folder)
    } == original_reports


@pytest.mark.parametrize(
    ("line", "error"), [('{"id":"cut', Exception), ('{"id":"a"}', InvalidCorpusError)]
)
def test_invalid_corpus_fails_before_writing_output(spark, inputs, line, error):
    with open(inputs[1], "a") as corpus:
        corpus.write(line)
    with pytest.raises(error, match="malformed article line|is repeated"):
        search_files_to_reports(spark, *inputs)
    assert not Path(inputs[2]).exists()


def test_empty_corpus_produces_no_reports(spark, inputs):
    Path(inputs[1]).write_text("")
    run = search_files_to_reports(spark, *inputs)
    assert run.hits().isEmpty()
    assert collect_sorted_rows(run.corpus_stats()) == [(0, 0, None, None)]


def test_cli_lists_and_runs_jobs(spark, small_folder, tmp_path, capsys):
    cli.main(["jobs"])
    assert "corpus_stats" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "validate_feed",
            small_folder,
            "--result",
            str(tmp_path / "verdicts"),
            "--out",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() > 0
    assert len(list(tmp_path.glob("*/quarantine/_SUCCESS"))) == 1
