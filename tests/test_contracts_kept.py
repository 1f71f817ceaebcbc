"""Side tables and logs that jobs leave behind hold what they promise."""

from conftest import dataset

from berth.plans import common, evaluation, ingest, workspace
from berth.sources import tables


def test_ingest_appends_to_the_stored_raw_table(spark):
    base = dataset("sf0.001")
    db, _ = common.work_database(spark, "test_ingest")
    lines, raw = common.read(spark, base, "manifest_lines"), common.passengers(spark, base)
    good = ingest.ingest_into(spark, lines, raw, db)
    assert tables.table_scan(spark, "passengers_raw", db).count() == raw.count() + good.count()
    quarantined = tables.table_scan(spark, "manifest_quarantine", db)
    parsed = tables.table_scan(spark, "manifest_parsed", db)
    assert quarantined.count() == parsed.count() - good.count() > 0


def test_retired_model_ends_with_its_deletion(spark):
    base = dataset("sf0.001")
    events = common.read(spark, base, "registry_events", ["seq", "name", "action", "version", "stage", "source"])
    last = workspace.retire_model(events, "survival-classifier", 10**9).orderBy("seq").collect()[-1]
    assert (last.name, last.action, last.version) == ("survival-classifier", "delete_model", None)


def test_auc_has_a_row_per_tree(spark):
    base = dataset("sf0.001")
    assert evaluation.roc_auc(spark, base).count() == common.read(spark, base, "tree_nodes").select(
        "artifact_id").distinct().count()


def test_baseline_is_scored_without_saved_trees(spark, tmp_path):
    base = dataset("sf0.001")
    for name in ("passengers", "tree_nodes"):
        common.read(spark, base, name).where("true" if name == "passengers" else "false").write.parquet(
            f"{tmp_path}/{name}.parquet")
    rows = evaluation.test_accuracy(spark, str(tmp_path)).collect()
    assert [r.artifact_id for r in rows] == [None] and rows[0].n_test > 0
