"""Quality filtering: fixed rules, then robust multivariate outliers for each language and source. Built-ins only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import bind_once
from broadsheet.llm.robust import chi_square_quantile, with_robust_distances
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import checkpoint_and_measure, stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

_SYMBOL_FEATURE_SQL = "20 * sqrt(n_symbols / word_chars)"
# The statistics vector. Logarithms and square roots make lengths and shares about normal, and the units are such that
# a difference of 1 is too small to matter. Sound texts often repeat one of a few lines, which a root would magnify.
FEATURE_EXPRESSIONS = (
    "20 * ln(word_chars / n_words)",
    _SYMBOL_FEATURE_SQL,
    "20 * sqrt(n_capitals / word_chars)",
    "20 * sqrt(1 - n_letters / word_chars)",
    "12 * n_dup_lines / n_lines",
    "5 * sqrt(n_repeat_words / n_words)",
)
# The features of a text shorter than this vary more by chance, so their squares are discounted in proportion. The
# symbol share is not, as chance does not fill even a short text with symbols.
MIN_STABLE_WORDS = 50

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SAMPLED_WINDOWS = 6


def compute_text_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns and counts about each whole ``text``, null being empty.

    A word is a run of anything but ASCII white space. ``word_chars``, ``n_letters``, ``n_capitals`` and ``n_symbols``
    count code points. ``n_lines`` counts the lines with a word, and ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` counts the words in any window of ``WINDOW_WORDS`` that occurs more than once. ``samples`` has
    the hashes of a few windows, chosen by hash, so that near copies mostly have the same.
    """
    text = F.coalesce("text", F.lit(""))

    def n_chars(members: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{members}+", ""))

    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    parts = docs.select(
        F.struct(*columns).alias("kept"),
        bind_once(words, _word_counts).alias("words"),
        bind_once(lines, _line_counts).alias("lines"),
        n_chars(f"[{SYMBOLS}]").alias("n_symbols"),
        n_chars(r"[\p{L}\p{M}]").alias("n_letters"),
        n_chars(r"\p{Lu}").alias("n_capitals"),
    )
    counts = parts.select(
        "kept.*", "words.*", "lines.*", "n_symbols", "n_letters", "n_capitals"
    )
    numbers = (name for name in counts.columns[len(columns) :] if name != "samples")
    return counts.withColumns({name: F.col(name).cast("long") for name in numbers})


def evaluate_quality(docs: DataFrame, false_alarm: float = 1e-4) -> DataFrame:
    """For every row: ``doc_id, lang, source``, the ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has under ``MIN_WORDS`` words or over ``MAX_REPEAT_PERCENT`` of them repeat; so
    does a null one. The others get the squared Mahalanobis ``distance`` of their ``FEATURES`` from the minimum
    covariance determinant estimate of their language and source, which leans on that of the language while the group is
    small. They are kept unless a normal distribution reaches it with less than ``false_alarm``. Under ``STEADY_WORDS``
    words, every feature but the symbol share counts for less. In the estimates a family of copies and near copies
    counts as about one text, so that a flood of them cannot become the norm.

    Null is a language and a source like any other, ids are only passed on, and every repeated row is judged and stays.
    An empty table gives no rows, and other columns are ignored. The texts are read once and never shuffled.
    """
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    statistics = compute_text_statistics(docs, "doc_id", "lang", "source")
    counted = stage(_with_dedup_weight(statistics), "statistics").withColumn(
        "base_failed", failed
    )
    vector = F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURE_EXPRESSIONS)))
    discount = F.expr(f"sqrt(least(1, n_words / {MIN_STABLE_WORDS}))")
    weights = F.array(
        *(
            F.lit(1.0) if feature == _SYMBOL_FEATURE_SQL else discount
            for feature in FEATURE_EXPRESSIONS
        )
    )
    judged = with_robust_distances(
        counted,
        ["lang", "source"],
        vector,
        len(FEATURE_EXPRESSIONS),
        weights=weights,
        mass=F.col("mass"),
    )
    outlying = F.coalesce(
        F.col("distance")
        > chi_square_quantile(1 - false_alarm, len(FEATURE_EXPRESSIONS)),
        F.lit(False),
    )
    return judged.drop("mass").withColumn("kept", ~F.col("base_failed") & ~outlying)


def _with_dedup_weight(statistics: DataFrame) -> DataFrame:
    """Replace ``samples`` by ``mass``: about one over the most texts that share a sample. Powers of two add exactly."""
    numbered = stage(
        statistics.withColumn("number", F.monotonically_increasing_id()), "samples"
    )
    uses = numbered.select("number", F.explode("samples").alias("sample"))
    shared = lookup_join(
        uses,
        checkpoint_and_measure(uses.groupBy("sample").count().where("count > 1")),
        ["sample"],
    )
    masses = checkpoint_and_measure(
        shared.groupBy("number").agg(F.expr("pow(2, -rint(log2(max(count)))) AS mass"))
    )
    return (
        numbered.join(masses.hinted, "number", "left")
        .fillna(1.0, ["mass"])
        .drop("number", "samples")
    )


def _line_counts(lines: Column) -> Column:
    repeats = F.size(lines) - F.size(F.array_distinct(lines))
    return F.struct(F.size(lines).alias("n_lines"), repeats.alias("n_dup_lines"))


def _word_counts(words: Column) -> Column:
    """Windows are sorted by hash. The first are the samples; equal hashes name suspects, whose texts then decide."""

    def window(start: Column) -> list[Column]:
        return [words[start + i] for i in range(WINDOW_WORDS)]

    def hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*window(start)).cast("long"), 32) + start

    def text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    def counts(ordered: Column) -> Column:
        suspects = F.transform(
            _filter_adjacent_duplicates(
                ordered, lambda packed: F.shiftright(packed, 32)
            ),
            text_and_start,
        )
        repeats = bind_once(
            F.sort_array(suspects),
            lambda by_text: _filter_adjacent_duplicates(
                by_text, lambda suspect: suspect["text"]
            ),
        )
        samples = F.transform(
            F.slice(ordered, 1, _SAMPLED_WINDOWS),
            lambda p: F.xxhash64(text_and_start(p)["text"]),
        )
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            bind_once(F.sort_array(repeats["start"]), _count_covered_words).alias(
                "n_repeat_words"
            ),
            F.array_distinct(samples).alias("samples"),
        )

    starts = F.when(
        F.size(words) >= WINDOW_WORDS,
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
    )
    return bind_once(
        F.sort_array(F.transform(starts.otherwise(F.array()), hash_and_start)), counts
    )


def _filter_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    """The values that share their key with a neighbour."""
    return F.filter(
        ordered,
        lambda value, i: key(value).isin(
            *(key(F.get(ordered, i + step)) for step in (-1, 1))
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the next one's start, at most its own."""
    added = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(added, F.lit(0), lambda total, words: total + words)
