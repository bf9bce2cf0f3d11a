"""Input fingerprints: unchanged files give the same digest, any added or replaced file a new one."""

from foldframe.sources.tables import input_fingerprint


def test_fingerprint_follows_the_files(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.createDataFrame([(1, -1, "0"), (1, 0, "C")], "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string")
    rows.write.parquet(f"{root}/bureau_balance.parquet")
    first = input_fingerprint(spark, root)
    assert input_fingerprint(spark, root) == first
    assert input_fingerprint(spark, root, ["bureau_balance"]) != input_fingerprint(spark, root, ["bureau"])
    rows.write.mode("append").parquet(f"{root}/bureau_balance.parquet")
    assert input_fingerprint(spark, root) != first
