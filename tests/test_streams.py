"""Streaming jobs: results independent of batch sizes, arrival order and restarts."""

import os

import pandas as pd
import pytest
from linkrank.streaming import links
from tests.compare import same_rows
from tests.conftest import data_dir

SOURCE = data_dir("odd")


def _split(frame: pd.DataFrame, folder: str, pieces: int, seed: int, repeat_some: bool = True) -> list[str]:
    """Write the rows in a shuffled order as ``pieces`` Parquet files; return their paths."""
    shuffled = frame.sample(frac=1.0, random_state=seed).reset_index(drop=True)
    if repeat_some:
        # Deliver a slice of rows a second time in a later file.
        shuffled = pd.concat([shuffled, shuffled.iloc[: max(1, len(shuffled) // 10)]], ignore_index=True)
    os.makedirs(folder, exist_ok=True)
    paths = []
    size = -(-len(shuffled) // pieces)
    for i in range(pieces):
        part = shuffled.iloc[i * size : (i + 1) * size]
        path = os.path.join(folder, f"piece-{i:03d}.parquet")
        part.to_parquet(path, index=False)
        paths.append(path)
    return paths


def _stage(paths: list[str], inbox: str) -> None:
    """Make files visible to the stream by linking them into its folder."""
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(inbox, os.path.basename(p)))


def _rows(df, cols):
    return [tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect()]


@pytest.mark.parametrize("kind", ["totals", "hourly"])
def test_link_streams_equal_batch_counts(spark, scratch, kind):
    frame = pd.read_parquet(f"{SOURCE}/site_links.parquet")
    paths = _split(frame, f"{scratch}/pieces", 5, 3)
    inbox, out = f"{scratch}/inbox", f"{scratch}/{kind}"
    start = links.start_inlink_totals if kind == "totals" else links.start_hourly_counts
    _stage(paths[:2], inbox)
    start(spark, inbox, out, max_files_per_trigger=1).awaitTermination()
    _stage(paths[2:], inbox)
    start(spark, inbox, out, max_files_per_trigger=2).awaitTermination()

    batch = spark.read.parquet(f"{SOURCE}/site_links.parquet")
    if kind == "totals":
        expected, got = links.inlink_totals(batch), spark.read.parquet(f"{out}/totals")
    else:
        expected, got = links.hourly_counts(batch), spark.read.parquet(f"{out}/totals")
    cols = expected.columns
    ok, why = same_rows(_rows(got.select(*cols), cols), _rows(expected, cols))
    assert ok, why


def test_a_batch_rewrites_only_its_buckets_and_survives_a_stop(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame([(title, n, n, None, None) for title, n in pairs], links.TOTALS_SCHEMA)

    table = links.totals_table(scratch, buckets=16)
    table.upsert(rows(*((f"t{i}", 1) for i in range(100))), 0)
    before = set(spark.read.parquet(table.path).inputFiles())
    table.stage(rows(("t1", 5), ("new", 1)), 1)  # stopped here: the next start replays the batch
    assert {r.entries for r in table.read(spark).collect()} == {1}
    table.upsert(rows(("t1", 5), ("new", 1)), 1)
    table.upsert(rows(("t1", 5), ("new", 1)), 1)
    after = spark.read.parquet(table.path)
    assert {r.dst_title: r.entries for r in after.collect()} == {f"t{i}": 1 for i in range(100)} | {"t1": 5, "new": 1}
    assert after.count() == 101 and 1 <= len(before - set(after.inputFiles())) <= 2


def test_hourly_counts_are_kept_in_their_table_alone_and_added_once(spark, scratch):
    frame = pd.read_parquet(f"{SOURCE}/site_links.parquet")
    inbox, out = f"{scratch}/inbox", f"{scratch}/hourly"
    _stage(_split(frame, f"{scratch}/pieces", 2, 6), inbox)
    query = links.start_hourly_counts(spark, inbox, out, max_files_per_trigger=1)
    query.awaitTermination()
    assert {o["operatorName"] for p in query.recentProgress for o in p["stateOperators"]} == {"dedupe"}
    os.remove(f"{out}/_checkpoint/commits/1")  # stopped just before the last batch was noted as done
    os.remove(f"{out}/_checkpoint/commits/.1.crc")
    again = links.start_hourly_counts(spark, inbox, out, max_files_per_trigger=1)
    again.awaitTermination()
    assert [p["batchId"] for p in again.recentProgress][:1] == [1]
    expected = links.hourly_counts(spark.read.parquet(f"{SOURCE}/site_links.parquet"))
    ok, why = same_rows(_rows(links.current_hourly(spark, out), expected.columns), _rows(expected, expected.columns))
    assert ok, why


def test_hourly_counts_of_a_folder_given_by_uri(spark, scratch):
    frame = pd.read_parquet(f"{SOURCE}/site_links.parquet").sort_values("seen_at")
    paths = _split(frame, f"{scratch}/pieces", 3, 4)
    inbox, out = f"{scratch}/inbox", f"{scratch}/hourly"
    _stage(paths, inbox)
    links.start_hourly_counts(spark, f"file://{inbox}", out, max_files_per_trigger=1).awaitTermination()
    expected = links.hourly_counts(spark.read.parquet(f"{SOURCE}/site_links.parquet"))
    cols = expected.columns
    ok, why = same_rows(_rows(links.current_hourly(spark, out).select(*cols), cols), _rows(expected, cols))
    assert ok, why


def test_a_missing_stream_source_raises(spark, scratch):
    with pytest.raises(Exception, match="(?i)not.exist|no such"):
        links.start_hourly_counts(spark, f"file://{scratch}/nothing", f"{scratch}/out")
