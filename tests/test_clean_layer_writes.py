"""How the clean tables are written: rows are exchanged once and never sampled first."""

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from payflow.plans.cleaning import write_clean_table
from payflow.plans.common import clean_layer
from payflow.plans.models import _classifier
from payflow.schemas import CLIENTS, EVENT_DATE, EVENTS, LANDING_COLUMNS, RAW_COLUMNS, RETRIES
from payflow.sources.raw import raw_table_path
from payflow.sources.tables import VersionedTable


def plans_written(monkeypatch):
    plans, write = [], VersionedTable.write_next

    def noted(self, df, *args, **options):
        plans.append(df._jdf.queryExecution().toString())
        return write(self, df, *args, **options)

    monkeypatch.setattr(VersionedTable, "write_next", noted)
    return plans


def test_events_are_not_sampled_before_writing(spark, monkeypatch, tmp_path):
    for table in (CLIENTS, EVENTS, RETRIES):
        texts = [F.concat(F.lit("2025-01-0"), F.col("id") + 1).alias(c) if c.endswith("_at") else F.col("id").cast("string").alias(c) for c in RAW_COLUMNS[table]]
        landed = [F.current_timestamp().alias(c) for c in LANDING_COLUMNS[table]]
        spark.range(5).select(*texts, *landed).write.parquet(raw_table_path(str(tmp_path), table))
    plans = plans_written(monkeypatch)
    events = clean_layer(spark, str(tmp_path)).tables()[1]
    assert len(plans) == 3 and events.count() == 5
    written = write_clean_table(spark, events, EVENTS, str(tmp_path / "out"))
    assert written.count() == 5 and EVENT_DATE not in written.columns
    assert len(plans) == 4 and not [p for p in plans if "rangepartitioning" in p]


def test_one_indexer_reads_all_categories(spark):
    stages = _classifier(["a", "b", "c"], ["x"], "label").getStages()
    assert [s.getInputCols() for s in stages if isinstance(s, StringIndexer)] == [["a", "b", "c"]]
