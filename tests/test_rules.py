"""Association rules against counting every set of names on every receipt."""

import itertools
import math
import random
from collections import Counter

import pytest

from frames import NAMED_LINES, sale_lines, parts
from yardlens.operators import catalogue, reconciliation
from yardlens.operators.rules import association_rules, frequent_sets
from yardlens.plans import inputs


def plain_rules(receipts, least, one_in=10_000):
    """Rules of all frequent sets, grown one name at a time."""
    least = max(least, math.ceil(len(receipts) / one_in))
    held = Counter(frozenset([name]) for names in receipts for name in names)
    counts = layer = {s: n for s, n in held.items() if n >= least}
    while layer:
        names = {name for s in layer for name in s}
        found = Counter()
        for receipt in receipts:
            for base in (s for s in layer if s <= receipt):
                found.update(base | {name} for name in (receipt & names) - base)
        # Each set is met once for every name that may come last.
        layer = {s: n // len(s) for s, n in found.items() if n // len(s) >= least}
        counts = counts | layer
    rules = {}
    for items, n in counts.items():
        for name in items if len(items) > 1 else ():
            confidence = n / counts[items - {name}]
            rules[tuple(sorted(items - {name})), name] = (n, confidence, confidence / (counts[frozenset([name])] / len(receipts)))
    return rules


def found_rules(df):
    return {(tuple(r.Antecedent), r.Consequent): (r.Receipts, pytest.approx(r.Confidence), pytest.approx(r.Lift)) for r in df.collect()}


def test_rules_of_any_size(spark):
    draw = random.Random(4)
    receipts = [frozenset(draw.sample("abcdefgh", draw.randint(1, 6))) for _ in range(80)] + [frozenset("éÉ b")] * 12
    rows = [(i, 100 * i + j, 1, name, 1, None, None, None) for i, r in enumerate(receipts) for j, name in enumerate([*r, min(r)])]
    found = found_rules(association_rules(spark.createDataFrame(rows, NAMED_LINES)))
    assert found == plain_rules(receipts, 10) and max(len(a) for a, _ in found) >= 3
    assert association_rules(spark.createDataFrame([], NAMED_LINES)).collect() == []
    assert association_rules(spark.createDataFrame(rows[:3], NAMED_LINES)).collect() == []


def test_frequent_sets_against_all_combinations(spark):
    draw = random.Random(5)
    receipts = [sorted(draw.sample("abcdefghij", draw.randint(0, 7))) for _ in range(60)] + [["é", "E", "e"]] * 9
    table = spark.createDataFrame([(r,) for r in receipts], "items array<string>")
    sets = frequent_sets(table, 9)
    counts = Counter(s for r in receipts for n in range(1, len(r) + 1) for s in itertools.combinations(sorted(r), n))
    assert {tuple(r["items"]): r.freq for r in sets.collect()} == {s: n for s, n in counts.items() if n >= 9}
    assert frequent_sets(table, 70).count() == 0


def test_rules_on_the_tables(spark, sf_small):
    lines = inputs.named_lines(spark, sf_small)
    receipts = {}
    for row in lines.select("TransactionID", "PartName").collect():
        receipts.setdefault(row.TransactionID, set()).add(row.PartName)
    found = found_rules(association_rules(lines))
    assert found == plain_rules([frozenset(r) for r in receipts.values()], 10) and found


def test_clean_names_map_to_themselves(spark):
    day = "2022-01-03 10:00:00"
    known = parts(spark, [(1, "A", "Door  left"), (2, "B", "door left "), (3, "C", " DOOR LEFT"), (4, "D", None), (5, "E", "Hood"), (6, "F", "hood")])
    lines = sale_lines(spark, [(1, 1, 2, 1, 1, "5", day), (2, 1, 2, 2, 1, "5", day), (2, 1, 2, 2, 1, "5", day), (3, 1, 3, 3, 1, "5", day)])
    found = {r.PartRno: (r.CleanName, r.Spellings, r.GroupLines) for r in catalogue.catalogue_names(lines, known).collect()}
    door, hood = ("door left ", 3, 3), ("Hood", 2, 0)
    assert found == {1: door, 2: door, 3: door, 5: hood, 6: hood}
    renamed = parts(spark, [(i, "X", name) for i, (name, *_) in found.items()])
    assert all(r.CleanName == r.LongName for r in catalogue.catalogue_names(lines, renamed).collect())


def test_lines_without_a_part_are_set_aside_once(spark):
    day = "2022-01-03 10:00:00"
    known = parts(spark, [(1, "A", "Door"), (285, "G", "GATE ADMISSION")])
    rows = [(1, 1, 1, 1, 1, "5", day), (2, 1, None, 2, 1, "5", day), (2, 1, None, 2, 1, "5", day), (3, 1, 9, 3, None, None, day),
            (4, 1, 285, 4, 1, "2", day), (5, 1, 1, 5, None, "2", day)]
    lines = sale_lines(spark, rows)
    aside = {(r.PosSaleDtlRno, r.LineClass) for r in reconciliation.unmatched_lines(lines, known).collect()}
    assert aside == {(2, "NoPartLines"), (3, "UnknownPartLines")} and reconciliation.unmatched_lines(lines, known).count() == 2
    assert [tuple(r)[1:8] for r in reconciliation.daily_reconciliation(lines, known).collect()] == [(6, 1, 1, 1, 1, 1, 1)]
