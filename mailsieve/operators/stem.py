"""Porter stemming (Porter, 1980) as Spark column expressions, in the extended form.

Each word's consonant/vowel pattern is a string of ``#`` (consonant) and
``*`` (vowel; ``y`` counts as a vowel after a consonant).  The measure ``m`` of
a stem is the number of ``*+#+`` runs in the pattern's prefix of the stem's
length, so every condition of the algorithm is a regular-expression test and
the whole stemmer runs in the JVM.  It is applied to distinct words only.

Departures from the 1980 paper, as in the common extended implementations:
words of one or two letters are left alone; ``ies`` on a four-letter word
becomes ``ie`` (``dies`` -> ``die``) and ``ied`` becomes ``ie`` or ``i``; a final
``y`` becomes ``i`` only after a consonant and not as the second letter; step 2
also maps ``fulli`` -> ``ful`` and ``logi`` -> ``log`` and uses ``bli`` -> ``ble``;
a few words have fixed stems (``EXCEPTIONS``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words with fixed stems in the extended stemmer.
EXCEPTIONS = {
    "skies": "sky",
    "sky": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "innings": "inning",
    "inning": "inning",
    "outings": "outing",
    "outing": "outing",
    "cannings": "canning",
    "canning": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}

# Step 2 suffix rules (applied when the stem's measure is above 0).
STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("bli", "ble"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("fulli", "ful"),
]

# Step 3 suffix rules (measure above 0).
STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 suffixes removed when the measure is above 1 ("ion" also needs s or t before it).
STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _pattern(w: Column) -> Column:
    vowels = F.regexp_replace(w, "[aeiou]", "*")
    y_vowels = F.regexp_replace(vowels, "(?<=[^*])y", "*")
    return F.regexp_replace(y_vowels, "[^*]", "#")


def _stem_len(w: Column, suffix: str) -> Column:
    return F.char_length(w) - F.lit(len(suffix))


def _cut(w: Column, suffix: str) -> Column:
    return F.left(w, _stem_len(w, suffix))


def _measure(pattern: Column, length: Column) -> Column:
    return F.size(F.regexp_extract_all(F.left(pattern, length), F.lit(r"\*+#+"), 0))


def _has_vowel(pattern: Column, length: Column) -> Column:
    return F.instr(F.left(pattern, length), "*") > 0


def _ends_double_consonant(stem: Column) -> Column:
    n = F.char_length(stem)
    last = F.substring(stem, -1, 1)
    return (n >= 2) & (F.substring(stem, -2, 1) == last) & (F.substring(_pattern(stem), -1, 1) == "#")


def _ends_cvc(stem: Column) -> Column:
    """Consonant, vowel, consonant other than w, x and y at the end; or a vowel and a consonant alone."""
    p = _pattern(stem)
    return (F.regexp_like(p, F.lit("#\\*#$")) & ~F.substring(stem, -1, 1).isin("w", "x", "y")) | (p == "*#")


def _longest_rule(w: Column, rules: list[tuple[str, Column]], default: Column) -> Column:
    """CASE over suffixes, longest first: the longest matching suffix alone decides."""
    expr = None
    for suffix, result in sorted(rules, key=lambda r: -len(r[0])):
        expr = (F.when(w.endswith(suffix), result) if expr is None else expr.when(w.endswith(suffix), result))
    return default if expr is None else expr.otherwise(default)


def _step1a(w: Column) -> Column:
    four_ies = (F.char_length(w) == 4) & w.endswith("ies")
    return F.when(four_ies, F.concat(_cut(w, "ies"), F.lit("ie"))).otherwise(
        _longest_rule(
            w,
            [
                ("sses", F.concat(_cut(w, "sses"), F.lit("ss"))),
                ("ies", F.concat(_cut(w, "ies"), F.lit("i"))),
                ("ss", w),
                ("s", _cut(w, "s")),
            ],
            w,
        )
    )


def _step1b_tidy(stem: Column) -> Column:
    return (
        F.when(stem.endswith("at") | stem.endswith("bl") | stem.endswith("iz"), F.concat(stem, F.lit("e")))
        .when(
            _ends_double_consonant(stem) & ~F.substring(stem, -1, 1).isin("l", "s", "z"),
            F.left(stem, F.char_length(stem) - 1),
        )
        .when((_measure(_pattern(stem), F.char_length(stem)) == 1) & _ends_cvc(stem), F.concat(stem, F.lit("e")))
        .otherwise(stem)
    )


def _step1b(w: Column) -> Column:
    p = _pattern(w)
    eed = F.when(_measure(p, _stem_len(w, "eed")) > 0, F.concat(_cut(w, "eed"), F.lit("ee"))).otherwise(w)
    ied = F.when(F.char_length(w) == 4, F.concat(_cut(w, "ied"), F.lit("ie"))).otherwise(
        F.concat(_cut(w, "ied"), F.lit("i"))
    )
    ed = F.when(_has_vowel(p, _stem_len(w, "ed")), _step1b_tidy(_cut(w, "ed"))).otherwise(w)
    ing = F.when(_has_vowel(p, _stem_len(w, "ing")), _step1b_tidy(_cut(w, "ing"))).otherwise(w)
    return _longest_rule(w, [("eed", eed), ("ied", ied), ("ed", ed), ("ing", ing)], w)


def _step1c(w: Column) -> Column:
    consonant_before = F.substring(_pattern(w), -2, 1) == "#"
    return F.when(
        w.endswith("y") & (F.char_length(w) > 2) & consonant_before,
        F.concat(_cut(w, "y"), F.lit("i")),
    ).otherwise(w)


def _measured_rules(w: Column, rules: list[tuple[str, str]], min_measure: int) -> Column:
    p = _pattern(w)
    return _longest_rule(
        w,
        [
            (
                suffix,
                F.when(
                    _measure(p, _stem_len(w, suffix)) > min_measure, F.concat(_cut(w, suffix), F.lit(repl))
                ).otherwise(w),
            )
            for suffix, repl in rules
        ],
        w,
    )


def _step4(w: Column) -> Column:
    p = _pattern(w)
    rules = []
    for suffix in STEP4:
        cond = _measure(p, _stem_len(w, suffix)) > 1
        if suffix == "ion":
            cond = cond & F.substring(_cut(w, "ion"), -1, 1).isin("s", "t")
        rules.append((suffix, F.when(cond, _cut(w, suffix)).otherwise(w)))
    return _longest_rule(w, rules, w)


def _step5(w: Column) -> Column:
    p = _pattern(w)
    m_stem = _measure(p, _stem_len(w, "e"))
    stem = _cut(w, "e")
    drop_e = w.endswith("e") & ((m_stem > 1) | ((m_stem == 1) & ~_ends_cvc(stem)))
    w5a = F.when(drop_e, stem).otherwise(w)
    p5 = _pattern(w5a)
    double_l = w5a.endswith("ll") & (_measure(p5, F.char_length(w5a)) > 1)
    return F.when(double_l, F.left(w5a, F.char_length(w5a) - 1)).otherwise(w5a)


def _step2_alli(w: Column) -> Column:
    """``alli`` becomes ``al`` first, so that the other rules of step 2 see the result (conditionally: condit)."""
    return _measured_rules(w, [("alli", "al")], 0)


def _step2(w: Column) -> Column:
    # The l of logi belongs to the measured stem.
    log = F.when(_measure(_pattern(w), _stem_len(w, "ogi")) > 0, _cut(w, "i")).otherwise(w)
    return F.when(w.endswith("logi"), log).otherwise(_measured_rules(w, STEP2, 0))


def _step3(w: Column) -> Column:
    return _measured_rules(w, STEP3, 0)


STEPS = [_step1a, _step1b, _step1c, _step2_alli, _step2, _step3, _step4, _step5]


def stem_words(words):
    """``(word, stem)`` for a DataFrame of distinct lower-cased ``word``.

    Each step is its own projection so the expression of one step is built
    on the column produced by the previous one.
    """
    exceptions = F.create_map(*[x for k, v in sorted(EXCEPTIONS.items()) for x in (F.lit(k), F.lit(v))])
    out = words.select("word", F.col("word").alias("s"))
    for step in STEPS:
        out = out.select("word", step(F.col("s")).alias("s"))
    fixed = F.try_element_at(exceptions, F.col("word"))
    return out.select(
        "word",
        F.when(fixed.isNotNull(), fixed).when(F.char_length("word") <= 2, F.col("word")).otherwise(F.col("s")).alias("stem"),
    )
