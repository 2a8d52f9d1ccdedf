"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kołcz et al. 2004). Built-ins only."""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import bind_once, repeat_rows
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import Pinned, checkpoint_and_measure

# Terms in at most a fifth and at least a five-hundredth of the documents.
IDF_BAND = (math.log(5), math.log(500))
# How often the lexicon is halved for each random subset: all of it, then five subsets of each size down to 1/1024.
SUBSET_HALVINGS = (0, *sorted(5 * list(range(1, 11))))
# A fingerprint stands on at least this many terms and this share of all, if the text has them.
MIN_TERMS, MIN_SHARE = 16, 0.2

_BLOCKING_KEY_TERMS = 5


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Pinned:
    """The ``term`` hashes whose inverse document frequency, ln(texts / texts with the term), lies within the band.

    Terms are lower-cased runs of letters and digits. A family of copies and near copies counts as one text, to which
    its rows contribute equally, so that a large one cannot make its own words look common. Nor do they look rare for
    it: a term also meets the band's upper end if it does so by rows. That end keeps the lexicon below twice exp(idf)
    times the mean number of terms in a text, whatever the corpus. Null texts are empty.
    """
    texts = docs.select(
        _hash_distinct_terms(F.coalesce("text", F.lit(""))).alias("terms")
    ).withColumn("family", _blocking_key("terms"))
    families = checkpoint_and_measure(
        texts.groupBy("family").agg(F.count("*").alias("size"))
    )
    sized = lookup_join(
        texts,
        checkpoint_and_measure(families.table.where("size > 1")),
        ["family"],
        "left",
    ).fillna(1, ["size"])
    # An inner explode would add a filter on the terms, which splits each text twice more.
    uses = sized.select("size", F.explode_outer("terms").alias("term"))
    # Decimals add up to the same in any order.
    sums = (
        "double(sum(cast(count / size AS decimal(28, 12)))) AS texts",
        "sum(count) AS rows",
    )
    counts = (
        uses.groupBy("term", "size").count().groupBy("term").agg(*map(F.expr, sums))
    )
    by_texts = F.log(F.try_divide(F.lit(families.rows), "texts"))
    by_rows = F.log(docs.count() / F.col("rows"))
    lowest, highest = idf_band
    return checkpoint_and_measure(
        counts.where(
            (by_texts >= lowest) & (F.least(by_texts, by_rows) <= highest)
        ).select("term")
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: Pinned,
    keys: Sequence[str] = ("doc_id",),
    halvings: Sequence[int] = SUBSET_HALVINGS,
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """``keys`` and ``fingerprint`` for every row.

    A fingerprint is one hash for each of ``halvings``, joined by colons: that of the text's sorted distinct terms
    within a random subset of the lexicon, or a blank if it has none. The whole lexicon gives the classic I-Match
    signature, which survives reordering and changes to very common or rare words. Smaller subsets survive larger edits.

    A handful of lexicon terms would not tell texts apart. So they are topped up to ``min_terms`` and to ``MIN_SHARE``
    of the text's terms from its other ones, in the order of their hashes. One more word thus changes two at most.

    A null text is empty, and a text without letters or digits is its own single term. Keys may be null, repeated rows
    stay, an empty table gives no rows, and other columns are ignored. Nothing is shuffled unless the lexicon is too
    large to send to every task.
    """
    slots = [f"key{i}" for i in range(len(keys))]
    texts = docs.select(
        *keys, _hash_distinct_terms(F.coalesce("text", F.lit("")))
    ).toDF(*slots, "terms")
    marked = (
        _match_lexicon_by_lookup(texts, lexicon)
        if lexicon.is_small
        else _match_lexicon_by_join(texts, lexicon)
    )
    lacking = F.expr(
        f"int(greatest({min_terms:d}, ceil({MIN_SHARE} * size(terms))) - size(listed))"
    )
    topped_up = F.concat(
        "listed", F.slice(F.sort_array(F.array_except("terms", "listed")), 1, lacking)
    )
    chosen = marked.withColumn(
        "terms", F.sort_array(F.when(lacking > 0, topped_up).otherwise(F.col("listed")))
    )
    quarters = {
        f"quarter{n}": F.expr(f"filter(terms, term -> (term & 3) = {n})")
        for n in range(4)
    }
    hashes = F.concat_ws(
        ":",
        *(
            _subset_hash(*subset_bitmask(number, own))
            for number, own in enumerate(halvings)
        ),
    )
    return (
        chosen.withColumns(quarters).select(*slots, hashes).toDF(*keys, "fingerprint")
    )


def subset_bitmask(number: int, halvings: int) -> tuple[int, int]:
    """A mask and the value that members have under it. Terms are hashes, so each bit halves the lexicon at random.

    Small subsets take turns in the four quarters that the last two bits make, and need look only at their own.
    """
    draw = random.Random(number)
    quartered = 3 if halvings > 2 else 0
    bits = sorted(range(2, 63), key=lambda _: draw.random())[
        : halvings - quartered.bit_count()
    ]
    mask = sum(1 << bit for bit in bits) | quartered
    return mask, mask & (draw.getrandbits(61) << 2 | number % 4)


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """The share of equal hashes, from 0 to 1, among those that are not blank in both fingerprints."""
    hashes = F.split(one, ":"), F.split(other, ":")
    equal = F.zip_with(
        *hashes, lambda a, b: F.when((a != "") | (b != ""), a.eqNullSafe(b))
    )
    return F.size(F.filter(equal, lambda same: same)) / F.size(F.array_compact(equal))


def _match_lexicon_by_lookup(texts: DataFrame, lexicon: Pinned) -> DataFrame:
    """Add the terms that are ``listed``, by looking them up in one value that holds the lexicon in hash buckets."""
    n_buckets = lexicon.rows // 2 + 1
    entries = lexicon.table.select(
        F.pmod("term", F.lit(n_buckets)).alias("bucket"), "term"
    )
    entries = entries.union(
        texts.sparkSession.range(n_buckets).select("id", F.lit(None))
    )
    buckets = entries.groupBy("bucket").agg(F.collect_list("term").alias("members"))
    table = buckets.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "members")))["members"]
    ).scalar()
    listed = f"filter(terms, term -> array_contains(lexicon[pmod(term, {n_buckets:d})], term)) AS listed"
    return texts.withColumn("lexicon", table).selectExpr(*texts.columns, listed)


def _match_lexicon_by_join(texts: DataFrame, lexicon: Pinned) -> DataFrame:
    """The same by a join. Equal rows become one when their terms are gathered again, and are then repeated."""
    slots = texts.drop("terms").columns
    uses = texts.withColumn("variant", F.xxhash64("terms")).select(
        *slots, "variant", F.explode("terms").alias("term")
    )
    marked = lookup_join(
        uses, lexicon.select("term", F.col("term").alias("listed")), ["term"], "left"
    )
    gathered = marked.groupBy(*slots, "variant").agg(
        F.collect_set("term").alias("terms"),
        F.collect_set("listed").alias("listed"),
        F.count("*").alias("uses"),
    )
    return repeat_rows(
        gathered.withColumn("times", F.expr("uses div size(terms)")), "times", "nth"
    )


def _subset_hash(mask: int, value: int) -> Column:
    candidates = f"quarter{value & 3}" if mask & 3 else "terms"
    members = f"filter({candidates}, term -> (term & {mask}L) = {value}L)"
    return F.expr(
        f"replace(hex(xxhash64({members})), hex(xxhash64(cast(array() AS array<long>))))"
    )


def _blocking_key(terms: str) -> Column:
    """A key that most near copies share. Terms are hashes, so the smallest are a sample that few edits change."""
    return F.xxhash64(F.slice(F.sort_array(terms), 1, _BLOCKING_KEY_TERMS))


def _hash_distinct_terms(text: Column) -> Column:
    """The distinct terms of a text, as 64-bit hashes."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    or_whole = bind_once(
        words, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(text))
    )
    return F.array_distinct(F.transform(or_whole, lambda word: F.xxhash64(word)))
