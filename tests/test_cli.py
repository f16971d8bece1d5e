"""The command-line programs chained over files: build, score, describe."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import spark_rows

from likewise import cli
from likewise.plans import catalog
from likewise.sources import textio


def _to_text(spark, folder: str, name: str, out: str) -> str:
    lines = spark.read.parquet(f"{folder}/{name}.parquet")
    lines.repartition(1).sortWithinPartitions("line_no").selectExpr("line AS value").write.text(out)
    return out


def test_build_score_describe(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    d = {n: _to_text(spark, folder, n, f"{scratch_dir}/{n}") for n in ("app_tag_dict", "aoi_dict", "model_dict", "model_weights")}
    till = str(catalog._till(spark, folder))
    cli.main([
        "build-features", "--device-log", f"{folder}/device_log.parquet", "--location-log", f"{folder}/location_log.parquet",
        "--app-tags", d["app_tag_dict"], "--aois", d["aoi_dict"], "--models", d["model_dict"],
        "--till-day", till, "--num-days", "60", "--out", f"{scratch_dir}/build", "--files", "3",
    ])
    features = textio.read_feature_table(spark, f"{scratch_dir}/build/features")
    assert spark_rows(features) == spark_rows(catalog.standard_feature_table(spark, folder))

    cli.main(["score", "--features", f"{scratch_dir}/build/features", "--model", d["model_weights"], "--out", f"{scratch_dir}/scores"])
    lines = textio.numbered_file_lines(spark, f"{scratch_dir}/scores").orderBy("line_no").collect()
    ranked = catalog.rank_devices(spark, folder).orderBy("rank").collect()
    assert [ln.line.split("\t")[0] for ln in lines] == [r.device_id for r in ranked]

    cli.main(["describe", "--input", f"{scratch_dir}/build/features", "--out", f"{scratch_dir}/stats", "--order", "2"])
    report = [r.line for r in textio.numbered_file_lines(spark, f"{scratch_dir}/stats/features").orderBy("line_no").collect()]
    assert report[0] == str(features.count())
    counts = [int(x.split(",")[1]) for x in report[1:]]
    assert counts == sorted(counts, reverse=True)


def test_activity_reads_a_log_without_source_and_odd_log_counts_are_rejected(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    till = str(catalog._till(spark, folder))
    ta = spark.read.parquet(f"{folder}/device_log.parquet").where("source = 'ta'").drop("source")
    ta.write.parquet(f"{scratch_dir}/ta")
    cli.main(["activity", "--device-log", f"{scratch_dir}/ta", "--till-day", till, "--num-days", "60", "--out", f"{scratch_dir}/timeline"])
    lines = spark.read.text(f"{scratch_dir}/timeline").count()
    assert lines == catalog.launch_timeline(spark, folder).count() > 0
    with pytest.raises(SystemExit):
        cli.main([
            "build-features", "--device-log", "a", "b", "--location-log", "c", "--app-tags", "d", "--aois", "e",
            "--models", "f", "--till-day", till, "--num-days", "1", "--out", f"{scratch_dir}/none",
        ])
