"""Owners linked by their spelling, against a comparison of all pairs. All names are made up."""

from __future__ import annotations

import random
import re
import unicodedata

from lotline.operators.owners import OWNER_COLUMNS
from lotline.operators.spellings import link_owner_spellings


def near(a: str, b: str) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < 12 or re.sub(r"\D", "", a) != re.sub(r"\D", "", b) or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[k + 1 :] == b[k + 1 :] and a[k].isalpha() and b[k].isalpha()
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return longer[:k] + longer[k + 1 :] == shorter and longer[k].isalpha()


def test_groups_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(9)
    names = {"CAFÉ 12", "CAFE-12", "CAFE 13", "--- ...", "***", "ÅNGSTRÖM HOLDINGS", "ANGSTROM HOLDING", "SHORT LLC", "SHORT LLD", "12345678901X", "12345678901Y", "12345678902Y"}
    for _ in range(40):
        base = "".join(r.choices("ABCDE 1", k=r.randint(9, 16))).strip()
        for _ in range(r.randint(1, 5)):
            names.add(base)
            k = r.randrange(len(base))
            base = r.choice([base[:k] + base[k + 1 :], base[:k] + r.choice("ABCDE ") + base[k:], base[:k] + r.choice("ABC1") + base[k + 1 :]]).strip() or "A"
    rows = [(name, name, r.randint(1, 4), r.randint(0, 3), 0, r.choice([0, 5, 7])) for name in sorted(names)]
    plain = {n: "".join(c for c in unicodedata.normalize("NFD", n) if c.isalnum()) for n in names}
    group = {n: {n} for n in names}
    for a in names:
        for b in names:
            if plain[a] and plain[b] and group[a] is not group[b] and near(plain[a], plain[b]):
                joined = group[a] | group[b]
                for n in joined:
                    group[n] = joined
    held = {row[0]: row for row in rows}
    want = {}
    for n in names:
        mine = [held[m] for m in group[n]]
        top = min(mine, key=lambda row: (-row[2], -row[5], row[0].encode()))
        want[n] = (top[0], len(mine), *(sum(row[k] for row in mine) for k in (2, 3, 4, 5)))
    schema = ", ".join(f"{c} {t}" for c, t in zip(OWNER_COLUMNS, ("string", "string", "int", "int", "int", "long")))
    assert {row[0]: tuple(row)[1:] for row in link_owner_spellings(spark.createDataFrame(rows, schema)).collect()} == want
    assert max(len(g) for g in group.values()) > 3
