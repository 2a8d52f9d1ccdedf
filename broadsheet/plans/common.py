"""Setup helpers shared by jobs."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from broadsheet.operators.corpus import Corpus, QueryBatch
from broadsheet.operators.search import Search
from broadsheet.sources.tables import Tables
from broadsheet.staging import new_staging_path


def build_archive_search(tables: Tables, **corpus_options) -> Search:
    """Build a search of the archive for the query batch. Options are passed to ``Corpus.analyze``."""
    return Search.prepare(
        tables.articles, tables.queries, tables.analyzer, **corpus_options
    )


def build_full_vocabulary_search(tables: Tables) -> Search:
    """Build a search of the archive for the query batch, with postings for all terms rather than only query terms."""
    return Search(
        Corpus.analyze(tables.articles, tables.analyzer),
        QueryBatch.analyze(tables.queries, tables.analyzer),
    )


def resolve_output_folder(spark: SparkSession, out: str | None, label: str) -> str:
    """Return ``out`` if given, otherwise a new staging path on shared storage."""
    return new_staging_path(spark, label) if out is None else str(out).rstrip("/")


def new_run_folder(parent: str) -> str:
    """Return a unique, timestamped path under ``parent`` so that a run never overwrites an earlier one."""
    return f"{str(parent).rstrip('/')}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
