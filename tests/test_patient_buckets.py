"""Patient history in buckets: same versions as one merge, and only touched buckets are rewritten."""

import os

import pytest

from builders import D, T, clean_tables, frame
from caregrid.plans import patient_buckets, profiles


def _files(root):
    return {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.startswith("part-")}


def test_feeds_rewrite_only_their_buckets(spark, scratch):
    # Made-up changes: the later feed repeats a row, restates an earlier day, and brings an unknown patient.
    first = [("CH-1", "PAT-1", D(2025, 6, 1), 1, "Waco", "TX", "en", "PAY-001", T(2026, 8, 11)),
             ("CH-2", "PAT-2", D(2026, 3, 1), 1, "Plano", "TX", "en", "PAY-002", T(2026, 8, 11))]
    second = [first[0], ("CH-3", "PAT-1", D(2025, 3, 1), 1, "Waco", "TX", "en", "PAY-001", T(2026, 8, 12)),
              ("CH-4", "PAT-1", D(2025, 6, 1), 2, "Austin", "TX", "en", "PAY-001", T(2026, 8, 12)),
              ("CH-5", "PAT-9", D(2026, 1, 1), 1, "Paris", "TX", "fr", "PAY-001", T(2026, 8, 12))]
    history = clean_tables(spark)["patient_profile_history"]
    feeds = [frame(spark, "profile_change_feed", rows) for rows in (first, second)]
    with pytest.raises(ValueError):
        patient_buckets.merge_feed(feeds[0], scratch)
    patient_buckets.build_history(history, scratch, buckets=64)
    bucket = {r.patient_id: r.b for r in feeds[0].unionByName(feeds[1]).select(
        "patient_id", patient_buckets.bucket_of(64).alias("b")).collect()}
    assert len(set(bucket.values())) == 3

    assert patient_buckets.merge_feed(feeds[0], scratch) == sorted([bucket["PAT-1"], bucket["PAT-2"]])
    before, state = _files(f"{scratch}/versions"), patient_buckets.read_state(spark, scratch)
    assert patient_buckets.merge_feed(feeds[1], scratch) == sorted([bucket["PAT-1"], bucket["PAT-9"]])
    written = _files(f"{scratch}/versions") - before
    assert before <= _files(f"{scratch}/versions") and written
    assert not any(f"bucket={bucket['PAT-2']}/" in path for path in written)
    assert patient_buckets.read_state(spark, scratch).runs[bucket["PAT-2"]] == state.runs[bucket["PAT-2"]]

    got = patient_buckets.stored_versions(spark, scratch)
    assert sorted((r.effective_from, r.effective_to, r.city) for r in got.collect() if r.patient_id == "PAT-1") == [
        (D(2025, 1, 1), D(2025, 3, 1), "Austin"), (D(2025, 3, 1), D(2025, 6, 1), "Waco"),
        (D(2025, 6, 1), D(2026, 1, 1), "Austin"), (D(2026, 1, 1), None, "Austin")]
    whole = profiles.scd2_apply_changes(history, feeds[0].unionByName(feeds[1]))
    assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0

    # Merging nothing, or the same feed again, changes no version.
    rows = sorted(map(str, got.collect()))
    assert patient_buckets.merge_feed(feeds[1].limit(0), scratch) == []
    patient_buckets.merge_feed(feeds[1], scratch)
    assert sorted(map(str, patient_buckets.stored_versions(spark, scratch).collect())) == rows
