"""The catalogue kept by a stream equals the one built from all rows at once."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ringside import datasets
from ringside.streaming import catalogue as C

TABLES = C.SOURCES


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_any_arrival_order_and_restarts_give_the_same_catalogue(spark, data_dir, tmp_path):
    """Files arrive in random order, in several calls; one batch is stopped half-way."""
    r = random.Random(2)
    source = f"{data_dir}/odd"
    arrived, state = tmp_path / "arrived", tmp_path / "state"
    parts = []
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{arrived}/{name}.parquet")
        split = tmp_path / name
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(str(split))
        parts += [(name, i, file) for i, file in enumerate(sorted(split.glob("part-*.parquet")))]
    r.shuffle(parts)
    for at in range(0, len(parts), 3):
        for name, i, file in parts[at : at + 3]:
            file.rename(arrived / f"{name}-{i}.parquet")
        if at == 0:
            stopped = C.CatalogueState._write

            def stop(self, rows, table, batch, *by):
                if table == "versions" and batch == 0:
                    raise RuntimeError("stopped")
                stopped(self, rows, table, batch, *by)

            C.CatalogueState._write = stop
            try:
                with pytest.raises(Exception, match="stopped"):
                    C.stream_catalogue(spark, str(arrived), str(state))
            finally:
                C.CatalogueState._write = stopped
        found = C.stream_catalogue(spark, str(arrived), str(state))
    expected = rows_of(datasets.combat_catalogue(spark, source))
    assert rows_of(found) == expected
    assert found.columns == datasets.combat_catalogue(spark, source).columns
    assert rows_of(C.CatalogueState(spark, str(state)).read()) == expected
