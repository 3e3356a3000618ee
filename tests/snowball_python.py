"""A plain-Python Snowball Russian stemmer, written directly from the published algorithm.

It is the brute-force version the Spark column expression is tested against.
"""

from __future__ import annotations

VOWELS = set("аеиоуыэюя")
PG1 = ["в", "вши", "вшись"]
PG2 = ["ив", "ивши", "ившись", "ыв", "ывши", "ывшись"]
ADJ = ["ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его", "ого", "ему",
       "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею"]
PART1 = ["ем", "нн", "вш", "ющ", "щ"]
PART2 = ["ивш", "ывш", "ующ"]
REFL = ["ся", "сь"]
VERB1 = ["ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно"]
VERB2 = ["ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен", "ило",
         "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю"]
NOUN = ["а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й", "иям",
        "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я"]
SUPER = ["ейш", "ейше"]
DERIV = ["ост", "ость"]


def _regions(w: str) -> tuple[int, int]:
    n = len(w)

    def past(i, want_vowel):
        while i < n and (w[i] in VOWELS) != want_vowel:
            i += 1
        return i + 1 if i < n else None

    pv = past(0, True)
    if pv is None:
        return n, n
    r1 = past(pv, False)
    k = past(r1, True) if r1 is not None else None
    p2 = past(k, False) if k is not None else None
    return pv, (p2 if p2 is not None else n)


def _longest(w: str, endings: list[str], start: int) -> str:
    best = ""
    for e in endings:
        if w.endswith(e) and len(w) - len(e) >= start and len(e) > len(best):
            best = e
    return best


def _after_a(w: str, e: str, start: int) -> bool:
    i = len(w) - len(e) - 1
    return i >= start and w[i] in "ая"


def stem(word: str) -> str:
    w = word.replace("ё", "е")
    pv, p2 = _regions(w)
    g = _longest(w, PG1 + PG2, pv)
    if g and (g in PG2 or _after_a(w, g, pv)):
        w = w[: -len(g)]
    else:
        r = _longest(w, REFL, pv)
        if r:
            w = w[: -len(r)]
        a = _longest(w, ADJ, pv)
        if a:
            w = w[: -len(a)]
            p = _longest(w, PART1 + PART2, pv)
            if p and (p in PART2 or _after_a(w, p, pv)):
                w = w[: -len(p)]
        else:
            v = _longest(w, VERB1 + VERB2, pv)
            if v and (v in VERB2 or _after_a(w, v, pv)):
                w = w[: -len(v)]
            else:
                n = _longest(w, NOUN, pv)
                if n:
                    w = w[: -len(n)]
    if w.endswith("и") and len(w) - 1 >= pv:
        w = w[:-1]
    d = _longest(w, DERIV, pv)
    if d and len(w) - len(d) >= p2:
        w = w[: -len(d)]
    s = _longest(w, SUPER, pv)
    if s:
        w = w[: -len(s)]
        if w.endswith("нн") and len(w) - 2 >= pv:
            w = w[:-1]
    elif w.endswith("нн") and len(w) - 2 >= pv:
        w = w[:-1]
    elif w.endswith("ь") and len(w) - 1 >= pv:
        w = w[:-1]
    return w
