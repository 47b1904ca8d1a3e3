"""Nightly stock loads, singly, together and repeated. Rows are made up."""

from __future__ import annotations

import os
import random

from carelake.plans import deliveries as d
from tests.helpers import D


def expected(rows):
    stock, log, nights = {}, [], {}
    for row, day, ph, med, qty, _, seq in sorted(rows, key=lambda r: (r[1], r[0])):
        count = nights.setdefault(day, [0, 0, 0, 0, 0])
        old = stock.get((ph, med))
        if old is None or seq > old[0]:
            stock[ph, med] = (seq, qty)
            count[old is not None] += 1
            if old is not None:
                log.append((len(log) + 1, med, None if qty is None or old[1] is None else qty - old[1]))
        else:
            count[2] += 1
        count[3:] = len(log), len(stock)
    return stock, log, [(day, *c) for day, c in nights.items()]


def test_nights_singly_together_and_again(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        rows.append((i, D(2022, 1, 1 + i // 20), rng.randint(1, 3), rng.randint(1, 3), rng.choice([None, 0, 5, 9, 20]), 0, rng.randint(1, 80) * 1000 + i))
        if rng.random() < 0.1:
            rows.append((1000 + i, *rows[-1][1:4], 99, *rows[-1][5:]))  # the same seq with another quantity
    table = spark.createDataFrame(rows, d.DELIVERY).repartition(3)
    stock, log, nights = expected(rows)
    for name, ends in (("together", [9]), ("singly", [1, 2, 2, 3, 4, 5, 6, 6])):
        root = os.path.join(tmp_path, name)
        for end in ends:
            d.load_nights(table.where(f"received_on <= '2022-01-0{end}'"), root)
        assert sorted(map(tuple, d.read_log(spark, root).collect())) == log
        assert {(r.pharmacyID, r.medicineID): (r.seq, r.quantity) for r in d.read_stock(spark, root).collect()} == stock
        assert sorted(map(tuple, d.read_nights(spark, root).collect())) == nights
