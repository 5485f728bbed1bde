"""Order-dependent repairs take their order from the data, so shuffling the
input rows across partitions never changes the result."""

from __future__ import annotations

from collections import Counter

from ringside.plans import processed as P


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_ragged_repair_ignores_input_order(spark, data_dir):
    ev = spark.read.parquet(f"{data_dir}/odd/event_rows.parquet")
    shuffled = ev.repartition(7, "event").sortWithinPartitions("scraped_at")
    assert _rows(P.processed_events_kestrel(ev)) == _rows(P.processed_events_kestrel(shuffled))


def test_section_labels_ignore_input_order(spark, data_dir):
    pay = spark.read.parquet(f"{data_dir}/odd/result_payloads.parquet")
    shuffled = pay.repartition(5, "url")
    assert _rows(P.processed_payload_results(pay)) == _rows(P.processed_payload_results(shuffled))
