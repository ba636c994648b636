"""Raw CSV landing files are read by header name with the null tokens mapped."""

import os
import tempfile

from payflow.schemas import CLIENTS
from payflow.sources.raw import read_any, read_raw


def test_csv_by_name_with_quotes_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "client_accounts.csv")
    # Made-up client rows for the test; columns deliberately out of order.
    text = (
        "notes,client_id,client_name,sector,contract_tier,sign_up_date\n"
        '"said ""hi"", then left",C1,"Acme, Inc",retail,basic,2024-01-01\n'
        "NA,C2,NULL,,N/A,nan\n"
        "None,C3,null,NaN,gold,2024-02-30\n"
    )
    with open(path, "w") as f:
        f.write(text)
    rows = {r.client_id: r for r in read_raw(spark, path, CLIENTS).collect()}
    assert rows["C1"].client_name == "Acme, Inc"
    assert rows["C1"].notes == 'said "hi", then left'
    assert rows["C2"].notes == "NA" and rows["C2"].contract_tier == "N/A"
    assert rows["C2"].client_name is None and rows["C2"].sector is None and rows["C2"].sign_up_date is None
    assert rows["C3"].notes == "None" and rows["C3"].client_name is None and rows["C3"].sector is None


def test_csv_without_newlines_is_split(spark, tmp_path):
    path = str(tmp_path / "retries.csv")
    spark.range(20_000).selectExpr("id", "repeat('x', 40) as text").coalesce(1).write.option("header", True).csv(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert read_any(spark, path).rdd.getNumPartitions() == 1
        spark.conf.set("spark.payflow.csvValuesWithNewlines", "false")
        split = read_any(spark, path)
        assert split.rdd.getNumPartitions() > 5 and split.distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.payflow.csvValuesWithNewlines")
