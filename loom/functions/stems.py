"""English stems by Porter's suffix stripping (1980), as a column expression.

A word is a run of consonants, then pairs of a vowel run and a consonant run,
then perhaps vowels; its measure is the number of pairs.  Each step looks at the
longest of its endings that the word has, and replaces it if the letters before
it fulfil the rule's condition.  A y after a vowel or at the start is a
consonant and stays written as Y until the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# what the letters before an ending must look like
ANY = ".*"
VOWEL = ".*[aeiouy].*"
MEASURE_1 = "[^aeiouy]*[aeiouy]+[^aeiouy].*"  # one pair or more
MEASURE_2 = "[^aeiouy]*[aeiouy]+[^aeiouy]+[aeiouy]+[^aeiouy].*"  # two pairs or more
ONE_PAIR = "[^aeiouy]*[aeiouy]+[^aeiouy]+[aeiouy]*"
SHORT_END = "[^aeiouy][aeiouy][^aeiouywxY]"  # consonant, vowel, consonant other than w, x, y

# endings and their replacements, as published
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
AFTER_ED_ING = {"at": "ate", "bl": "ble", "iz": "ize"}
LONG_ENDINGS = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "abli": "able",
    "alli": "al", "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate",
    "ator": "ate", "alism": "al", "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al",
    "iviti": "ive", "biliti": "ble"}
MIDDLE_ENDINGS = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
LAST_ENDINGS = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
                "ism", "ate", "iti", "ous", "ive", "ize")


def _replace(word: Column, condition: str, ending: str, new: str) -> Column:
    return F.regexp_replace(word, f"^({condition}){ending}$", f"$1{new}")


def _step(word: Column, rules: dict[str, tuple[str, str]]) -> Column:
    """Apply the rule (condition, replacement) of the longest ending that the word has."""
    out = F.lit(None).cast("string")
    for ending in sorted(rules, key=len, reverse=True):
        condition, new = rules[ending]
        out = F.coalesce(out, F.when(word.endswith(ending), _replace(word, condition, ending, new)))
    return F.coalesce(out, word)


def _without_ed_ing(word: Column) -> Column:
    """Drop -ed and -ing after a vowel and mend the letters before; -eed becomes -ee."""
    bare = F.regexp_replace(word, f"^({VOWEL})(ed|ing)$", "$1")
    mended = F.coalesce(
        *[F.when(bare.endswith(a), F.concat(F.substring(bare, F.lit(1), F.length(bare) - len(a)), F.lit(b)))
          for a, b in AFTER_ED_ING.items()],
        F.when(bare.rlike(r"([^aeiouylsz])\1$"), F.substring(bare, F.lit(1), F.length(bare) - 1)),
        F.when(bare.rlike(f"^{ONE_PAIR}$") & bare.rlike(f"{SHORT_END}$"), F.concat(bare, F.lit("e"))), bare)
    return (F.when(word.endswith("eed"), _replace(word, MEASURE_1, "eed", "ee"))
            .when(bare != word, mended).otherwise(word))


def english_stem(word: Column) -> Column:
    """The stem of a lower-case word; words of up to two letters or with others than a to z stay.

    The expression holds some sixty patterns: apply it to distinct words.
    """
    steps = [
        lambda w: F.regexp_replace(F.regexp_replace(w, "^y", "Y"), "([aeiouy])y", "$1Y"),
        lambda w: _step(w, {a: (ANY, b) for a, b in PLURALS.items()}),
        _without_ed_ing,
        lambda w: F.regexp_replace(w, f"^({VOWEL})[yY]$", "$1i"),
        lambda w: _step(w, {a: (MEASURE_1, b) for a, b in LONG_ENDINGS.items()}),
        lambda w: _step(w, {a: (MEASURE_1, b) for a, b in MIDDLE_ENDINGS.items()}),
        lambda w: _step(w, {a: (MEASURE_2 + ("(?<=[st])" if a == "ion" else ""), "") for a in LAST_ENDINGS}),
        lambda w: (F.when(w.rlike(f"^{MEASURE_2}e$"), F.substring(w, F.lit(1), F.length(w) - 1))
                   .when(w.rlike(f"^{ONE_PAIR}e$") & ~w.rlike(f"{SHORT_END}e$"),
                         F.substring(w, F.lit(1), F.length(w) - 1)).otherwise(w)),
        lambda w: F.when(w.rlike(f"^{MEASURE_2}$") & w.endswith("ll"),
                         F.substring(w, F.lit(1), F.length(w) - 1)).otherwise(w),
    ]
    # each step is a lambda over a one-word array, so that it reads the last one's result once
    stem = F.array(word)
    for step in steps:
        stem = F.transform(stem, step)
    return F.when(word.rlike("^[a-z]{3,}$"), F.lower(stem[0])).otherwise(word)
