"""Search and ranking of news archives on Apache Spark."""

from broadsheet.functions.analyzer import Analyzer
from broadsheet.operators.corpus import Corpus, InvalidCorpusError, QueryBatch
from broadsheet.operators.search import Search, rank_documents
from broadsheet.sources.files import read_articles, read_queries
from broadsheet.sources.reports import write_rankings

__all__ = [
    "Analyzer",
    "Corpus",
    "InvalidCorpusError",
    "QueryBatch",
    "Search",
    "rank_documents",
    "read_articles",
    "read_queries",
    "write_rankings",
]
