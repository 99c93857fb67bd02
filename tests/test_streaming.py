"""Streaming jobs: restart from saved progress without losing or repeating rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from cohortkit.plans import label_index, tags
from cohortkit.streaming import label_counts, seller_gross, unused_coupon
from cohortkit.streaming.common import run_to_completion
from helpers import as_bag


def _split_table(src: str, dst_dir: str, parts: int, repeat_first: bool = True) -> list[str]:
    """Writes the rows of ``src`` as ``parts`` files; the last file repeats the first one's rows."""
    table = pq.read_table(src)
    size = (table.num_rows + parts - 1) // parts
    os.makedirs(dst_dir, exist_ok=True)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if repeat_first:
        chunks.append(chunks[0])
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _stage(tmp_path, odd, name, files):
    """Copies table ``name`` of ``odd`` into a folder table and returns (source folder, staged files)."""
    staged = tmp_path / "staged"
    paths = _split_table(os.path.join(odd, f"{name}.parquet"), str(staged), files)
    live = tmp_path / "tables" / name
    live.mkdir(parents=True)
    return str(tmp_path / "tables"), live, paths


def _release(live, paths):
    for p in paths:
        pq.write_table(pq.read_table(p), str(live / os.path.basename(p)))


def test_unused_coupon_stream_restarts_without_repeats(spark, odd, tmp_path):
    source, live, paths = _stage(tmp_path, odd, "coupon_holdings", 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _release(live, paths[:2])
    run_to_completion(unused_coupon.start(spark, source, out, ck, max_files_per_trigger=1))
    _release(live, paths[2:])
    run_to_completion(unused_coupon.start(spark, source, out, ck, max_files_per_trigger=1))
    got = as_bag(spark.read.parquet(out).collect())
    want = as_bag(tags.tag_unused_coupon(spark, odd).collect())
    assert got == want


def test_label_count_stream_restarts_without_double_counting(spark, odd, tmp_path):
    source, live, paths = _stage(tmp_path, odd, "member_profile", 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _release(live, paths[:1])
    run_to_completion(label_counts.start(spark, source, out, ck))
    _release(live, paths[1:])
    run_to_completion(label_counts.start(spark, source, out, ck, max_files_per_trigger=1))
    got = as_bag(spark.read.parquet(out).collect())
    want = as_bag(label_index.label_value_counts(spark, odd).collect())
    assert got == want


def test_seller_gross_stream_counts_each_entry_once(spark, odd, tmp_path):
    source, live, paths = _stage(tmp_path, odd, "settlement_ledger", 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _release(live, paths[:1])
    run_to_completion(seller_gross.start(spark, source, out, ck))
    _release(live, paths[1:])
    run_to_completion(seller_gross.start(spark, source, out, ck))
    got = {r.id_code: (r.gross, r.entries) for r in spark.read.parquet(out).collect()}
    ledger = [r for r in pq.read_table(os.path.join(odd, "settlement_ledger.parquet")).to_pylist()]
    seen, want = set(), {}
    for r in ledger:
        if r["id"] in seen:
            continue
        day = r["created_at"][:10]
        if r["abm_level"] == 5 and r["money_out"] != 0 and not r["return_id"] and "2024-07-01" <= day <= "2025-06-30":
            seen.add(r["id"])
            g, n = want.get(r["id_code"], (0, 0))
            want[r["id_code"]] = (g + r["money_out"], n + 1)
    assert got == want


def test_a_later_date_does_not_take_over_earlier_totals(spark, odd, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_completion(label_counts.start(spark, odd, out, ck, dt="2025-06-29"))
    run_to_completion(label_counts.start(spark, odd, out, ck))
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(label_index.label_value_counts(spark, odd).collect())
