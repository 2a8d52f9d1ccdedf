import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.functions.porter import (
    STEP3_SUFFIXES,
    STEP2_SUFFIXES,
    STEP4_SUFFIXES,
    stem_prefix,
    stem,
)

# Example words from Porter's 1980 paper, each paired with its final stem after all steps.
PAPER_EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration digitizer:digit vietnamization:vietnam predication:predic operator:oper feudalism:feudal
    decisiveness:decis hopefulness:hope callousness:callous triplicate:triplic formative:form formalize:formal
    electrical:electr goodness:good revival:reviv allowance:allow inference:infer airliner:airlin adjustable:adjust
    defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend adoption:adopt
    communism:commun activate:activ homologous:homolog effective:effect bowdlerize:bowdler probate:probat rate:rate
    cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil
""".split()

SUFFIXES = [
    "s",
    "ies",
    "ed",
    "ing",
    "y",
    "e",
    "bility",
    *STEP2_SUFFIXES,
    *STEP3_SUFFIXES,
    *STEP4_SUFFIXES,
]


@pytest.mark.parametrize("example", PAPER_EXAMPLES)
def test_stems_match_paper_examples(example):
    word, expected = example.split(":")
    assert stem(word) == expected


def test_later_algorithm_revisions_are_not_applied():
    assert [stem(word) for word in ("possibly", "analogy", "probably")] == [
        "possibli",
        "analogi",
        "probabl",
    ]


def test_only_the_longest_suffix_is_tried():
    assert stem("element") == "element"
    assert stem("opinion") == "opinion"


def test_short_tokens_and_digits():
    assert [stem(word) for word in ("is", "s", "ies", "1990s", "a11ed", "yyy")] == [
        "is",
        "s",
        "i",
        "1990",
        "a1",
        "yyi",
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.text("abeilsty1", min_size=1, max_size=6),
    st.lists(st.sampled_from(SUFFIXES), max_size=3),
)
def test_token_starts_with_stem_prefix(root, suffixes):
    token = root + "".join(suffixes)
    assert token.startswith(stem_prefix(stem(token)))
