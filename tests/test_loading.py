"""Loading made-up source tables: only rows with missing or repeated keys are grouped."""

from orderwatch.sources import validate
from orderwatch.sources.tables import SCHEMAS


def test_only_rows_with_missing_or_repeated_keys_are_grouped(spark, tmp_path, monkeypatch):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/in/{name}.parquet")
    rows = [(p, None) for p in ("A", "B", "B", None, "C")]
    spark.createDataFrame(rows, SCHEMAS["valid_patients"]).write.mode("overwrite").parquet(f"{tmp_path}/in/valid_patients.parquet")
    grouped, profile = [], validate.profile_table

    def watched(df, key):
        grouped.extend(df.collect())
        return profile(df, key)

    monkeypatch.setattr(validate, "profile_table", watched)
    report = validate.load_sources(spark, f"{tmp_path}/in", f"{tmp_path}/out").where("table_name = 'valid_patients'")
    assert {r.rule: r.n_rows for r in report.collect()} == {"read": 5, "null_key": 1, "repeated_row": 1, "key_conflict": 0}
    assert sorted(str(r[0]) for r in grouped) == ["B", "B", "None"]
    assert sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/out/clean/valid_patients").collect()) == ["A", "B", "C"]
