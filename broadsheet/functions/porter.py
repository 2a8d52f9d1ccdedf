"""The Porter stemmer, from "An algorithm for suffix stripping" (Program 14(3), 1980).

Implements the original rules without the later amendments: ``abli`` becomes ``able`` and there is no rule
for ``logi``. Digits are treated as consonants.
"""

# The paper's suffix tables for steps 2, 3 and 4: suffix -> replacement.
STEP2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# For each step: its rules, its suffixes sorted longest first, and the minimum measure of the remaining stem.
_STEPS = [
    (rules, tuple(sorted(rules, key=len, reverse=True)), min_measure)
    for rules, min_measure in [
        (STEP2_SUFFIXES, 1),
        (STEP3_SUFFIXES, 1),
        (STEP4_SUFFIXES, 2),
    ]
]
_CHAR_CLASS_TABLE = bytes(
    ord("v" if chr(code) in "aeiou" else "y" if chr(code) == "y" else "c")
    for code in range(256)
)


def stem(token: str) -> str:
    """Return the stem of a lower-case token. Tokens shorter than three characters are returned unchanged."""
    if len(token) < 3:
        return token
    word = token
    if word[-1] == "s" and word[-2] != "s":
        word = word[:-2] if word.endswith(("sses", "ies")) else word[:-1]
    if word.endswith(("ed", "ing")):
        word = _strip_participle(word)
    if word[-1] == "y" and b"v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, suffixes, min_measure in _STEPS:
        if word.endswith(suffixes):
            suffix = next(filter(word.endswith, suffixes))
            base = word[: -len(suffix)]
            if _measure(base) >= min_measure and (suffix != "ion" or base[-1] in "st"):
                word = base + rules[suffix]
    if word[-1] == "e" and _measure(word[:-1]) > 0 and not _is_short_stem(word[:-1]):
        word = word[:-1]
    if word.endswith("ll") and _measure(word) > 1:
        word = word[:-1]
    return word


def stem_prefix(term: str) -> str:
    """Return a prefix shared by all tokens with this stem. The rules only shorten a word or change its last letter."""
    return term[:-1] or term


def _cv_pattern(word: str) -> bytes:
    """Map each vowel to ``v`` and each consonant to ``c``; ``y`` is a vowel after a consonant."""
    pattern = b"v" + word.encode("ascii", "replace").translate(_CHAR_CLASS_TABLE)
    while b"y" in pattern:
        pattern = pattern.replace(b"vy", b"vc").replace(b"cy", b"cv")
    return pattern[1:]


def _measure(word: str) -> int:
    return _cv_pattern(word).count(b"vc")


def _is_short_stem(word: str) -> bool:
    """Return True for stems such as ``hop`` and ``fil``, which take or keep a final ``e``."""
    pattern = _cv_pattern(word)
    return (
        pattern.count(b"vc") == 1 and pattern.endswith(b"cvc") and word[-1] not in "wxy"
    )


def _strip_participle(word: str) -> str:
    """Apply step 1b: remove ``ed`` or ``ing``, then restore a final ``e`` or undouble a consonant where needed."""
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = word[:-2] if word.endswith("ed") else word[:-3]
    pattern = _cv_pattern(base)
    if b"v" not in pattern:
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short_stem(base):
        return base + "e"
    if pattern.endswith(b"cc") and base[-1] == base[-2] and base[-1] not in "lsz":
        return base[:-1]
    return base
