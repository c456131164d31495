"""Output tables across runs: made-up keys and rows."""

from __future__ import annotations

from blackbar.sinks import new_run, read_current, read_outputs, write_run


def _run(spark, out, keys, alerted):
    run = new_run()
    rows = [(k, k in alerted) for k in keys]
    status = spark.createDataFrame(rows, "doc_key string, alerted boolean")
    write_run(status.where("alerted").select("doc_key"), f"{out}/alerts", run)
    write_run(status, f"{out}/status", run)


def test_later_runs_replace_only_the_keys_they_process(spark, tmp_path):
    out = str(tmp_path)

    def alerts():
        return {r["doc_key"] for r in read_outputs(spark, out, "alerts").collect()}

    _run(spark, out, ["k1", "k2"], {"k1", "k2"})
    _run(spark, out, ["k3"], {"k3"})
    assert alerts() == {"k1", "k2", "k3"}
    _run(spark, out, ["k1"], set())  # k1 no longer alerts, and the run has no alert at all
    assert alerts() == {"k2", "k3"}
    _run(spark, out, [], set())
    assert alerts() == {"k2", "k3"}
    status = {r["doc_key"]: r["alerted"] for r in read_current(spark, f"{out}/status", ["doc_key"]).collect()}
    assert status == {"k1": False, "k2": True, "k3": True}


def test_a_run_without_status_rows_does_not_count(spark, tmp_path):
    out = str(tmp_path)
    _run(spark, out, ["k1"], {"k1"})
    write_run(spark.createDataFrame([("k1",), ("k9",)], "doc_key string"), f"{out}/alerts", new_run())
    assert [r["doc_key"] for r in read_outputs(spark, out, "alerts").collect()] == ["k1"]
