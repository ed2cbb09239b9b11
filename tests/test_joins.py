"""Tables that grow with the ledger are joined by shuffles, however small Spark thinks they are."""

import pytest

from golden import results_rows
from imprint.operators import export
from imprint.sources.tables import ledger_schema

SETTING = "spark.sql.autoBroadcastJoinThreshold"


def broadcasts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


@pytest.mark.parametrize("name", ["export_changes", "export_loss_audit"])
def test_estimated_sizes_decide_no_broadcast(spark, scratch, name):
    spark.createDataFrame([], ledger_schema()).write.parquet(f"{scratch}/ledger")
    results_rows(spark).write.parquet(f"{scratch}/results")

    def planned() -> int:
        ledger, results = spark.read.parquet(f"{scratch}/ledger"), spark.read.parquet(f"{scratch}/results")
        more = {"latest_batch": 1} if name == "export_changes" else {}
        return broadcasts(getattr(export, name)(ledger, results, **more))

    by_estimate, before = planned(), spark.conf.get(SETTING)
    try:
        spark.conf.set(SETTING, "-1")
        assert by_estimate == planned()
    finally:
        spark.conf.set(SETTING, before)
