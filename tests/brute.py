"""Brute-force versions in plain Python, for comparison."""

import re
from collections import Counter

WS = re.compile(r"[ \t\n\x0b\f\r]+")


def fields(line):
    if line == "":
        return [""]
    if WS.fullmatch(line):
        return []
    return WS.split(WS.sub("", line[::-1], count=1)[::-1] if WS.search(line[-1]) else line)


def clean(line):
    t = line.strip("".join(chr(i) for i in range(33))).replace(",", "")
    return fields(t)


def pairs(items, window):
    out = []
    for i, w in enumerate(items):
        for j in range(i + 1, len(items)):
            if window == "until_repeat" and items[j] == w:
                break
            out.append((i, j, w, items[j]))
    return out


def pair_counts(seqs, window="rest_of_line"):
    c = Counter()
    for items in seqs:
        c.update((w, u) for _, _, w, u in pairs(items, window))
    return dict(c)


def shares(counts):
    tot = Counter()
    for (w, _), n in counts.items():
        tot[w] += n
    return {(w, u): n / tot[w] for (w, u), n in counts.items()}
