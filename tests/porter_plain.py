"""Plain Python transcription of the published Porter (1980) rules, used only to check the Spark version."""
def cons(w, i):
    c = w[i]
    if c in "aeiou":
        return False
    if c == "y":
        return True if i == 0 else not cons(w, i - 1)
    return True

def m(stem):
    p = "".join("C" if cons(stem, i) else "V" for i in range(len(stem)))
    return p.count("VC")

def vowel(stem):
    return any(not cons(stem, i) for i in range(len(stem)))

def dbl(w):
    return len(w) >= 2 and w[-1] == w[-2] and cons(w, len(w) - 1)

def cvc(w):
    return (len(w) >= 3 and cons(w, len(w) - 1) and not cons(w, len(w) - 2)
            and cons(w, len(w) - 3) and w[-1] not in "wxy")

def longest(w, rules, cond):
    for suf, rep in sorted(rules, key=lambda r: -len(r[0])):
        if w.endswith(suf):
            st = w[: len(w) - len(suf)]
            return st + rep if cond(st, suf) else w
    return w

def stem(w):
    from tidepool.functions.porter import STEP2_RULES, STEP3_RULES, STEP4_SUFFIXES
    if len(w) <= 2:
        return w
    if w.endswith("sses"): w = w[:-2]
    elif w.endswith("ies"): w = w[:-2]
    elif w.endswith("ss"): pass
    elif w.endswith("s"): w = w[:-1]
    def fix(st):
        if st.endswith(("at", "bl", "iz")): return st + "e"
        if dbl(st) and st[-1] not in "lsz": return st[:-1]
        if m(st) == 1 and cvc(st): return st + "e"
        return st
    if w.endswith("eed"):
        if m(w[:-3]) > 0: w = w[:-1]
    elif w.endswith("ed"):
        if vowel(w[:-2]): w = fix(w[:-2])
    elif w.endswith("ing"):
        if vowel(w[:-3]): w = fix(w[:-3])
    if w.endswith("y") and vowel(w[:-1]): w = w[:-1] + "i"
    w = longest(w, STEP2_RULES, lambda st, s: m(st) > 0)
    w = longest(w, STEP3_RULES, lambda st, s: m(st) > 0)
    w = longest(w, [(s, "") for s in STEP4_SUFFIXES],
                lambda st, s: m(st) > 1 and (s != "ion" or st.endswith(("s", "t"))))
    if w.endswith("e"):
        st = w[:-1]
        if m(st) > 1 or (m(st) == 1 and not cvc(st)): w = st
    if m(w) > 1 and dbl(w) and w.endswith("l"): w = w[:-1]
    return w
