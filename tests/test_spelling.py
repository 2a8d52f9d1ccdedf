import random

from broadsheet import Analyzer
from broadsheet.operators.spelling import find_similar_words, spelling_suggestions
from broadsheet.sources.schemas import TABLE_SCHEMAS
from tests.support.brute_force import edit_distance
from tests.support.rows import START_TIME, article, articles, collect_sorted_rows, table


def test_finds_all_words_within_edit_distance_at_any_length(spark):
    rng = random.Random(2)

    def misspell(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos] + rng.choice(["", "a", "z"]) + word[pos + rng.randrange(2) :]
            )
        return word or "a"

    tokens = {
        "".join(rng.choices("abc", k=size))
        for size in [*range(1, 28), 40, 90]
        for _ in range(2)
    }
    words = {misspell(token) for token in sorted(tokens) for _ in range(12)}
    candidate_pairs = [
        (token, word)
        for token in tokens
        for word in words
        if abs(len(token) - len(word)) <= 2
    ]
    expected = sorted(
        (*pair, edit_distance(*pair))
        for pair in candidate_pairs
        if edit_distance(*pair) <= 2
    )
    actual = find_similar_words(
        table(spark, "token string", zip(tokens)),
        table(spark, "word string", zip(words)),
    )
    assert (
        collect_sorted_rows(actual.distinct(), "token", "word", "distance") == expected
    )


def test_suggestions_are_ranked_by_distance_then_frequency_then_alphabetically(spark):
    corpus = articles(spark, article("a", "the cart", "card card bolt boat ponies"))
    requests = [
        (1, "CARX carx"),
        (1, "CARX carx"),
        (2, "carx boxt pony the"),
        (3, "acrt zzzzzz"),
        (4, None),
    ]
    log = table(
        spark,
        TABLE_SCHEMAS["search_requests"],
        [(request_id, START_TIME, text) for request_id, text in requests],
    )
    assert collect_sorted_rows(
        spelling_suggestions(corpus, log, Analyzer(frozenset({"the"})))
    ) == [
        ("acrt", 1, "cart", 2),
        ("boxt", 1, "boat", 1),
        ("carx", 2, "card", 1),
        ("zzzzzz", 1, None, None),
    ]
