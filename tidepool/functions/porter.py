"""The Porter (1980) suffix-stripping stemmer as Spark column expressions.

Every step is a pure expression of the word, so stemming runs inside the
JVM with no Python worker and no shuffle, per token or inside an array
``transform``. The rules are written out as one Spark SQL expression,
built as text and parsed once, which keeps planning cheap. Conditions use the word's consonant/vowel pattern: each
letter maps to ``V`` (a, e, i, o, u, or y after a consonant) or ``C``
(everything else, including non-ASCII letters). A stem's measure m is the
number of ``VC`` transitions in its pattern, and the pattern of a stem is a
prefix of the word's pattern, so one pattern per step serves every rule.

Words of one or two letters are returned unchanged, as in common
implementations of the algorithm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rules of steps 2-4 of the algorithm as (suffix, replacement); the condition
# is m > 0 for steps 2 and 3 and m > 1 for step 4 (where "ion" also needs a
# stem ending in s or t). Within a step only the longest matching suffix is
# considered.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def cv_pattern(w: str) -> str:
    """SQL for the ``C``/``V`` pattern of the lower-case word expression ``w``."""
    base = f"regexp_replace(translate({w}, 'aeiou', 'VVVVV'), '[^Vy]', 'C')"
    with_y = f"regexp_replace({base}, '^y', 'C')"
    # A y is a vowel after a consonant and a consonant after a vowel; runs of
    # y alternate, which three rounds resolve for runs up to six letters.
    for _ in range(3):
        with_y = f"regexp_replace({with_y}, '(?<=C)y', 'V')"
        with_y = f"regexp_replace({with_y}, '(?<=V)y', 'C')"
    return f"(CASE WHEN instr({w}, 'y') > 0 THEN {with_y} ELSE {base} END)"


def _stem(w: str, n: int) -> str:
    return f"left({w}, length({w}) - {n})"


def _m_gt0(p: str) -> str:
    return f"(instr({p}, 'VC') > 0)"


def _m_gt1(p: str) -> str:
    return f"({p} RLIKE 'VC.*VC')"


def _m_eq1(p: str) -> str:
    return f"({_m_gt0(p)} AND NOT {_m_gt1(p)})"


def _has_vowel(p: str) -> str:
    return f"(instr({p}, 'V') > 0)"


def _ends(w: str, suffix: str) -> str:
    return f"endswith({w}, '{suffix}')"


def _last(w: str) -> str:
    return f"substring({w}, -1, 1)"


def _ends_double_consonant(w: str, p: str) -> str:
    return (f"(length({w}) >= 2 AND endswith({p}, 'CC') "
            f"AND substring({w}, -1, 1) = substring({w}, -2, 1))")


def _ends_cvc(w: str, p: str) -> str:
    return f"(endswith({p}, 'CVC') AND {_last(w)} NOT IN ('w', 'x', 'y'))"


def _apply_longest(w: str, p: str, rules: list[tuple[str, str]],
                   cond: Callable[[str, str, str], str]) -> str:
    # Longest suffix first; only that rule is considered.
    branches = []
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        n = len(suffix)
        stem, stem_p = _stem(w, n), _stem(p, n)
        branches.append(f"WHEN {_ends(w, suffix)} THEN (CASE WHEN {cond(stem, stem_p, suffix)} "
                        f"THEN concat({stem}, '{repl}') ELSE {w} END)")
    return f"(CASE {' '.join(branches)} ELSE {w} END)"


def step1a(w: str, p: str) -> str:
    return (f"(CASE WHEN {_ends(w, 'sses')} THEN {_stem(w, 2)} "
            f"WHEN {_ends(w, 'ies')} THEN {_stem(w, 2)} "
            f"WHEN {_ends(w, 'ss')} THEN {w} "
            f"WHEN {_ends(w, 's')} THEN {_stem(w, 1)} ELSE {w} END)")


def step1b(w: str, p: str) -> str:
    def fix(stem: str, sp: str) -> str:
        return (f"(CASE WHEN {_ends(stem, 'at')} OR {_ends(stem, 'bl')} OR {_ends(stem, 'iz')} "
                f"THEN concat({stem}, 'e') "
                f"WHEN {_ends_double_consonant(stem, sp)} AND {_last(stem)} NOT IN ('l', 's', 'z') "
                f"THEN {_stem(stem, 1)} "
                f"WHEN {_m_eq1(sp)} AND {_ends_cvc(stem, sp)} THEN concat({stem}, 'e') "
                f"ELSE {stem} END)")

    ed, edp = _stem(w, 2), _stem(p, 2)
    ing, ingp = _stem(w, 3), _stem(p, 3)
    return (f"(CASE WHEN {_ends(w, 'eed')} THEN (CASE WHEN {_m_gt0(_stem(p, 3))} "
            f"THEN {_stem(w, 1)} ELSE {w} END) "
            f"WHEN {_ends(w, 'ed')} THEN (CASE WHEN {_has_vowel(edp)} THEN {fix(ed, edp)} "
            f"ELSE {w} END) "
            f"WHEN {_ends(w, 'ing')} THEN (CASE WHEN {_has_vowel(ingp)} THEN {fix(ing, ingp)} "
            f"ELSE {w} END) ELSE {w} END)")


def step1c(w: str, p: str) -> str:
    return (f"(CASE WHEN {_ends(w, 'y')} AND {_has_vowel(_stem(p, 1))} "
            f"THEN concat({_stem(w, 1)}, 'i') ELSE {w} END)")


def step2(w: str, p: str) -> str:
    return _apply_longest(w, p, STEP2_RULES, lambda s, sp, _: _m_gt0(sp))


def step3(w: str, p: str) -> str:
    return _apply_longest(w, p, STEP3_RULES, lambda s, sp, _: _m_gt0(sp))


def step4(w: str, p: str) -> str:
    def cond(s: str, sp: str, suffix: str) -> str:
        if suffix == "ion":
            return f"({_m_gt1(sp)} AND ({_ends(s, 's')} OR {_ends(s, 't')}))"
        return _m_gt1(sp)

    return _apply_longest(w, p, [(x, "") for x in STEP4_SUFFIXES], cond)


def step5(w: str, p: str) -> str:
    stem, sp = _stem(w, 1), _stem(p, 1)
    drop_e = (f"({_ends(w, 'e')} AND ({_m_gt1(sp)} OR "
              f"({_m_eq1(sp)} AND NOT {_ends_cvc(stem, sp)})))")
    return f"(CASE WHEN {drop_e} THEN {stem} ELSE {w} END)"


def step5b(w: str, p: str) -> str:
    return (f"(CASE WHEN {_m_gt1(p)} AND {_ends_double_consonant(w, p)} AND {_ends(w, 'l')} "
            f"THEN {_stem(w, 1)} ELSE {w} END)")


# Each step with the suffixes that its rules look for; it leaves all other words as they are.
STEPS = [
    (step1a, ["s"]), (step1b, ["ed", "ing"]), (step1c, ["y"]), (step2, [s for s, _ in STEP2_RULES]),
    (step3, [s for s, _ in STEP3_RULES]), (step4, STEP4_SUFFIXES), (step5, ["e"]), (step5b, ["ll"]),
]


def may_change(w: str, suffixes: list[str]) -> str:
    """SQL for a quick test that holds for every word with one of the ``suffixes``, and for few others."""
    n = min(2, *map(len, suffixes)) if len(suffixes) > 1 else len(suffixes[0])
    endings = ", ".join(f"'{e}'" for e in sorted({s[-n:] for s in suffixes}))
    return f"substring({w}, -{n}, {n}) IN ({endings})"


def stem_array_sql(words: str) -> str:
    """SQL for the Porter stems of every element of the array expression ``words``.

    Each step is its own array transform. Words whose ending no rule of the step
    can match pass through it; for the others, an inner transform binds the word and
    its consonant/vowel pattern, so each rule reads them as plain struct fields and
    the expression grows linearly with the number of steps.
    """
    a = words
    for i, (step, suffixes) in enumerate(STEPS):
        x, s = f"x{i}", f"s{i}"
        changed = (f"element_at(transform(array(named_struct('w', {x}, 'p', {cv_pattern(x)})), "
                   f"{s} -> {step(f'{s}.w', f'{s}.p')}), 1)")
        a = f"transform({a}, {x} -> CASE WHEN {may_change(x, suffixes)} THEN {changed} ELSE {x} END)"
    return f"zip_with({words}, {a}, (o, t) -> CASE WHEN length(o) <= 2 THEN o ELSE t END)"


def stem_array(words: str) -> Column:
    """Porter stems of an array column given by name or SQL expression."""
    return F.expr(stem_array_sql(words))


def porter_stem(word: str) -> Column:
    """Porter stem of one lower-case word column given by name or SQL expression."""
    return F.expr(f"element_at({stem_array_sql(f'array({word})')}, 1)")
