"""Holding spells, stored runs and untyped files against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from realgains import queries as q
from realgains.sources.exports import read_strings


def spells(events):
    """Walk each symbol's days, purchases before sells."""
    by_symbol = defaultdict(lambda: defaultdict(list))
    for e in events:
        if e.day:
            by_symbol[e.account_id, e.symbol][e.day].append(e)
    for key, days in by_symbol.items():
        held, number, spell = 0, 0, None
        for day in sorted(days):
            for e in sorted(days[day], key=lambda e: e.sold):
                held = max(held - e.quantity, 0) if e.sold else held + e.quantity
            if held and not spell:
                number, spell = number + 1, [day, 0]
            if spell:
                spell[1] = max(spell[1], held)
                if not held:
                    yield *key, number, spell[0], day, spell[1], 0
                    spell = None
        if spell:
            yield *key, number, spell[0], None, spell[1], held


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_difference_of_stored_runs_equals_restated_lines(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = Counter(map(tuple, q.restated_lines(spark, folder).collect()))
    assert want and Counter(map(tuple, q.stored_run_difference(spark, folder).collect())) == want


def test_large_untyped_file_is_read_by_several_tasks(spark, scratch):
    with open(f"{scratch}/a.tsv", "w", encoding="utf-8") as file:
        file.write("\ufeffSymbol\t Quantity \n" + "".join(f"S{i}\t{i:09d}\n" for i in range(20000)))
    with open(f"{scratch}/b.tsv", "w", encoding="utf-8") as file:
        file.write("quantity\tnote\n0010\t\"two\twords\"\n7\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        table = read_strings(spark, scratch, "\t")
        assert table.rdd.getNumPartitions() > 4
        rows = Counter((r.symbol, r.quantity, r.note) for r in table.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == Counter([*((f"S{i}", f"{i:09d}", None) for i in range(20000)), (None, "0010", "two\twords"), (None, "7", None)])
