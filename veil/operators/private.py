"""Totals with differential privacy: what is released hardly depends on any one person.

Each person counts once and with a limited amount, and every total gets noise as large as one
person's share divided by its part of epsilon. The groups are listed in advance, as even their
presence would tell something.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product
from secrets import SystemRandom

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def laplace(scale: float) -> float:
    """Noise around 0 with mean size ``scale``, from the operating system's random source."""
    sign = 1 if SystemRandom().getrandbits(1) else -1
    return -sign * scale * math.log(1 - SystemRandom().random())


def private_totals(rows: DataFrame, person: str, groups: Mapping[str, Sequence[str]], amount: str, limit: float, epsilon: float) -> DataFrame:
    """``people`` and ``total`` of ``amount`` for every combination of the listed ``groups``, each with half of ``epsilon``.

    Texts match the listed values without regard to case and blanks around them; other rows, and
    rows without a person, are left out. Of several rows of a person the first counts, in the order
    of the lists and then of the amount, nulls last. Amounts are limited to 0..``limit``, null being 0.
    Noise is drawn once per call, so that reading the result again does not average it away.
    """
    places = {name: F.array_position(F.array(*[F.lit(v.lower()) for v in values]), F.lower(F.trim(name))) for name, values in groups.items()}
    known = rows.select(person, *[p.alias(name) for name, p in places.items()], F.col(amount).cast("double").alias("amount")).where(F.col(person).isNotNull())
    for name in groups:
        known = known.where(F.col(name) > 0)
    first = known.groupBy(person).agg(F.min(F.struct(*groups, F.col("amount").isNull(), "amount")).alias("row")).select("row.*")
    limited = F.least(F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0)), F.lit(float(limit)))
    true = first.groupBy(*groups).agg(F.count(F.lit(1)).alias("true_people"), F.sum(limited).alias("true_total"))

    noise = [2 / epsilon, 2 * limit / epsilon]
    lists = [list(enumerate(values, 1)) for values in groups.values()]
    grid = [(*[i for i, _ in cell], *[v for _, v in cell], *map(laplace, noise)) for cell in product(*lists)]
    kinds = [*[f"{name} int" for name in groups], *[f"{name}_text string" for name in groups], "noise_people double", "noise_total double"]
    cells = rows.sparkSession.createDataFrame(grid, ", ".join(kinds)).join(true, [*groups], "left")
    noisy = lambda name: (F.coalesce(f"true_{name}", F.lit(0)) + F.col(f"noise_{name}")).alias(name)
    return cells.select(*[F.col(f"{name}_text").alias(name) for name in groups], noisy("people"), noisy("total"))
