"""Predefined corpus jobs over a directory of Parquet tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job applies one operator to a full table and returns a compact report on every document, page, chunk or vector.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.frames import join_nested_rows, unnest_rows
from broadsheet.llm.language import LanguageModel
from broadsheet.llm.matrices import is_finite, is_valid_vector
from broadsheet.llm.minhash import MinHashConfig
from broadsheet.llm.mixing import SourceMix, cyclic_weights, mix_sources
from broadsheet.llm.near_duplicates import find_near_duplicates
from broadsheet.llm.packing import pack_documents
from broadsheet.llm.personal_data import HIGH_PRECISION_RECOGNIZERS, find_personal_data
from broadsheet.llm.quality import evaluate_quality
from broadsheet.llm.quantization import compress_vectors
from broadsheet.llm.repeated_spans import remove_repeated_spans
from broadsheet.llm.substrings import remove_repeated_substrings
from broadsheet.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    flag_toxic,
    fit_language_thresholds,
)
from broadsheet.llm.urls import apply_url_rules
from broadsheet.llm.whitening import Whitening, scaled_squared_distance
from broadsheet.llm.word_codes import split_on_whitespace
from broadsheet.staging import checkpoint_and_measure, stage

ARROW_BATCH_BYTES = 6 << 20
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Scale and offset used to convert embeddings to fixed point before whitening.
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000
URL_RULES_SQL = """
    SELECT * FROM (VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')) AS rules(host, path, verdict)"""
# Reference SQL implementation of ``repeated_substring_report`` (DuckDB dialect).
REPEATED_WORDS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (own ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
        FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    ), judged AS (
        SELECT doc_id, place, word,
               place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
        FROM windows
    ), covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id"""

_N_REMOVED_SQL = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. A batch of documents is ten times as large and is held in memory several times.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Configure the session for long texts and read a Parquet table from ``data_dir``."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the high-precision kinds."""
    high_precision_kinds = [
        recognizer.kind for recognizer in HIGH_PRECISION_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_precision_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_precision_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    predictions_df = LanguageModel.fit(docs.where(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a source mix the same size as the corpus."""
    plan_df = default_mix(read_table(spark, data_dir)).per_document()
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity, holding out one fifth of the labels from both training and threshold fitting.

    A model is overconfident on its training data, so thresholds are calibrated on a quarter of the remaining labels.
    That calibration set is scored by a second model trained the same way but without it.
    """
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    is_calibration = _in_fold(0, of=4)
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    calibration_df = ToxicityModel.fit(docs, labels_df.where(~is_calibration)).score(
        docs.where(is_calibration & ~is_held_out)
    )
    thresholds = fit_language_thresholds(
        stage(calibration_df.select("doc_id", "lang", "score"), "toxicity"), labels_df
    )
    scored_df = stage(
        ToxicityModel.fit(docs, labels_df)
        .score(docs)
        .select("doc_id", "lang", "score"),
        "toxicity",
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    flagged_df = flag_toxic(scored_df, thresholds)
    return flagged_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics and whether it passes the base rules and the outlier test."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return default_packing(read_table(spark, data_dir), tokenizer_dir).drop("ids")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, based on four-word shingles, and whether it is retained."""
    return find_near_duplicates(
        read_table(spark, data_dir), MinHashConfig(shingle_words=4)
    ).per_document()


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matching rule and verdict from ``URL_RULES_SQL`` for each page."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        spark.sql(URL_RULES_SQL),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates a 50-byte span of an earlier one, with a digest of the remainder."""
    return remove_repeated_spans(
        read_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        _N_REMOVED_SQL,
        "bigint(size(removed)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in a previously seen 20-gram, with a digest of the remaining words."""
    deduplicated_df = remove_repeated_substrings(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    remaining_words_df = deduplicated_df.select(
        "doc_id", F.expr(_N_REMOVED_SQL), split_on_whitespace("remaining").alias("kept")
    )
    digest_sql = "sha2(array_join(kept, ' '), 256) AS kept_sha256"
    return remaining_words_df.selectExpr(
        "doc_id", "size(kept) + n_removed AS n_words", "n_removed", digest_sql
    )


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's eight whitened principal components, one per row, with its exact ``deviation``.

    ``deviation`` is the squared distance from the mean times n². With several million vectors or more it overflows
    64 bits and is null; use ``wide_deviation`` in that case.
    """
    fixed_point_sql = (
        f"try_add(floor({FIXED_POINT_SCALE} * double(entry)), {FIXED_POINT_OFFSET})"
    )
    finite_df = read_table(spark, data_dir, "embeddings").where(is_finite("embedding"))
    vectors_df = stage(
        finite_df.selectExpr(
            "vec_id", f"transform(embedding, entry -> {fixed_point_sql}) AS x"
        ),
        "points",
    )
    model = Whitening.fit(vectors_df, column="x")
    vectors_df = vectors_df.where(is_valid_vector("x", len(model.mean)))
    entries_df = vectors_df.select(F.posexplode_outer("x").alias("place", "entry"))
    dimension_sums = sorted(
        entries_df.groupBy("place")
        .agg(F.sum(F.col("entry").cast("decimal(28, 0)")))
        .collect()
    )
    deviation = scaled_squared_distance(
        "x", model.n, [int(total) for _, total in dimension_sums]
    )
    whitened_df = model.apply(vectors_df, "x").withColumn("wide_deviation", deviation)
    components_df = whitened_df.select(
        "vec_id",
        "wide_deviation",
        F.posexplode_outer("whitened").alias("place", "whitened"),
    )
    return components_df.where("place IS NOT NULL").select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.expr(
            f"if(wide_deviation < {2**63}, bigint(wide_deviation), NULL) AS deviation"
        ),
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
        "wide_deviation",
    )


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's four-byte code and squared error, its label's total error, and a digest of the codebooks."""
    compression = compress_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    )
    label_key = F.struct("label")
    label_errors = checkpoint_and_measure(
        compression.rows.groupBy(label_key.alias("key")).agg(
            F.try_sum("error").alias("label_error")
        )
    )
    digest = hashlib.sha256(
        ",".join(map(str, compression.quantizer.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    encoded_df = unnest_rows(
        join_nested_rows(compression.rows, label_key, label_errors),
        label_error=F.col("label_error"),
    )
    hex_code = F.lower(F.hex("code")).alias("code")
    return encoded_df.select(
        "vec_id",
        hex_code,
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def default_mix(docs: DataFrame) -> SourceMix:
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def default_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return the chunks with their token ids and checksums.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )
    return chunks_df.select(*columns)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. The split is reproducible in any engine; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
