"""Test native heap trimming, which keeps multi-step jobs from accumulating driver JVM memory."""

from py4j.protocol import Py4JError

from spyhop import scratch


def test_store_trims_native_heap_on_cluster(spark, monkeypatch):
    scratch_space = scratch.ScratchSpace(spark, "steps")
    original_trim = scratch._trim_native_heap
    trim_results = []
    monkeypatch.setattr(scratch, "_is_local", lambda master: False)
    monkeypatch.setattr(
        scratch,
        "_trim_native_heap",
        lambda session: trim_results.append(original_trim(session)),
    )
    assert scratch_space.store(spark.range(5)).count() == 5
    assert len(trim_results) == 1


def test_store_succeeds_when_heap_trim_is_unsupported(spark, monkeypatch):
    def raise_unsupported(_):
        raise Py4JError("no such operation")

    scratch_space = scratch.ScratchSpace(spark, "steps")
    monkeypatch.setattr(scratch, "_is_local", lambda master: False)
    monkeypatch.setattr(scratch, "_trim_native_heap", raise_unsupported)
    assert scratch_space.store(spark.range(5)).count() == 5
