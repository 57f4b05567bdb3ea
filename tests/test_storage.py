"""Tests for table storage: warehouse loads, catalog schemas and the relational database export."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardwarden.plans.loading import (
    BLACKLIST_LOADER,
    TRANSACTION_LOADER,
    load_masters,
    get_or_build_owners,
)
from cardwarden.plans.sql import LOAD_TRANSACTION_FACTS
from cardwarden.runtime import new_work_folder_path
from cardwarden.sources import catalog, queries
from cardwarden.sources.database import Database, too_long
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import (
    ACCOUNTS,
    BLACKLIST,
    CARDHOLDERS,
    CARDS,
    STAGED_BLACKLIST,
    STAGED_TRANSACTIONS,
    TRANSACTIONS,
    WriteMode,
    Table,
)
from tests.support.builders import frame, read_folder, write_bank_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)

LOG, LATEST, KEYED = (
    Table(mode.value, "k string, v bigint", mode, ("k",)) for mode in WriteMode
)


def test_publish_is_idempotent_per_load_id(spark, warehouse):
    for load_id, value in (("01", 1), ("02", 2), ("01", 3)):
        df = frame(spark, LOG, [("a", value)]).select("v", "k")
        warehouse.publish_all(load_id, {LOG: df, LATEST: df})
    assert_same_rows(collect_rows(warehouse.read(LOG)), [("a", 1), ("a", 2)])
    assert collect_rows(warehouse.read(LATEST)) == [("a", 2)]
    assert collect_rows(warehouse.read(LATEST, before="02")) == [("a", 1)]
    assert collect_rows(warehouse.read(LOG, before="01")) == []


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    df = spark.range(8).selectExpr("'a' AS k", "id AS v")
    warehouse.publish(LOG, "1", df)
    failing_df = df.withColumn(
        "k", F.when(F.col("v") == 7, F.raise_error("disk full")).otherwise("a")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish_all("2", {LOG: df, LATEST: failing_df})
    assert (
        warehouse.read(LOG).count()
        == spark.read.parquet(f"{warehouse.root}/{LOG.name}").count()
        == 8
    )

    warehouse.publish_all("2", {LOG: df, LATEST: df})
    assert (warehouse.read(LOG).count(), warehouse.read(LATEST).count()) == (16, 8)


def test_upserts_deletes_and_compaction(spark, warehouse):
    def publish_changes(load_id, rows):
        warehouse.publish(
            KEYED,
            load_id,
            frame(spark, KEYED, rows).withColumn("withdrawn", F.col("v").isNull()),
        )

    publish_changes("008", [("a", 1), ("b", 1), (None, 1), ("c", 1)])
    publish_changes("009", [("a", None), (None, 2)])
    assert_same_rows(
        collect_rows(warehouse.read(KEYED)), [("b", 1), (None, 2), ("c", 1)]
    )
    warehouse.compact(KEYED)
    publish_changes("010", [("a", 3), ("b", None)])
    assert_same_rows(
        collect_rows(warehouse.read(KEYED)), [("a", 3), (None, 2), ("c", 1)]
    )
    assert not any(
        "load_id=000000001_008" in path for path in warehouse.read(KEYED).inputFiles()
    )


def test_compacting_append_table_does_not_duplicate_rows(spark, warehouse):
    for load_number, since in enumerate([None, "0", None, "2", None, "0", None]):
        warehouse.publish(
            LOG, str(load_number), frame(spark, LOG, [("a", load_number)])
        )
        for _ in range(2 if since else 0):
            warehouse.compact(LOG, since)
        assert_same_rows(
            collect_rows(warehouse.read(LOG)),
            [("a", n) for n in range(load_number + 1)],
        )
    partition_dirs = {path.split("/")[-2] for path in warehouse.read(LOG).inputFiles()}
    assert partition_dirs == {
        "load_id=000000006_5.since.000000001_0",
        "load_id=000000007_6",
    }
    assert warehouse.read(LOG, before="5").count() == 5


def test_reload_is_idempotent_and_does_not_modify_initial_data(
    spark, tmp_path, hostile_dir
):
    initial_files = read_folder(hostile_dir)
    warehouse = Warehouse(spark, str(tmp_path), hostile_dir)
    for load_id in ("1", "2"):
        TRANSACTION_LOADER.load(warehouse, warehouse.read(STAGED_TRANSACTIONS), load_id)
    assert_matches_sql(
        warehouse.read(TRANSACTIONS), connect(hostile_dir), LOAD_TRANSACTION_FACTS
    )
    assert read_folder(hostile_dir) == initial_files


def test_loads_apply_in_publish_order_regardless_of_load_id(spark, warehouse):
    for value, load_id in enumerate(["2024-03-01", "000", "zzz", "2024-02-01"]):
        warehouse.publish(LATEST, load_id, frame(spark, LATEST, [("a", value)]))
        assert collect_rows(warehouse.read(LATEST)) == [("a", value)]


def test_catch_up_backfills_earlier_date_and_quarantines_once_after_compaction(
    spark, warehouse
):
    early, late = date(2024, 3, 1), date(2024, 3, 2)
    invalid_rows = [(early, "twice", late), (late, "twice", late), (early, None, late)]
    for load_number, rows in enumerate(
        [
            [(early, "a", late), *invalid_rows],
            [(late, "b", late)],
            [(early, "c", early)],
        ]
    ):
        warehouse.compact(BLACKLIST_LOADER.target)
        warehouse.publish(
            STAGED_BLACKLIST, str(load_number), frame(spark, STAGED_BLACKLIST, rows)
        )
        BLACKLIST_LOADER.catch_up(warehouse)
    assert_same_rows(
        collect_rows(warehouse.read(BLACKLIST)),
        [("a", early), ("b", late), ("c", early)],
    )
    reasons = ["conflicting_key", "conflicting_key", "null_key"]
    quarantine_df = spark.read.parquet(
        f"{warehouse.root}/quarantine_passport_blacklist"
    ).drop("load_id")
    assert_same_rows(
        collect_rows(quarantine_df),
        [(*row, reason) for row, reason in zip(invalid_rows, reasons)],
    )


def test_master_data_is_reloaded_only_when_source_files_change(warehouse, tmp_path):
    for card in ("old", "new"):
        masters_dir = write_bank_tables(tmp_path / "masters", {CARDS: [(card,)]})
        for _ in range(2):
            load_masters(warehouse, masters_dir)
    assert len(warehouse.loads(CARDS)) == 2 and collect_rows(warehouse.read(CARDS)) == [
        ("new", None, None, None)
    ]


def test_owners_join_is_materialized_once_per_master_data_change(
    spark, warehouse, tmp_path
):
    master_data = {
        CARDS: [("old", "account")],
        ACCOUNTS: [("account", None, "client")],
        CARDHOLDERS: [("client",)],
    }
    load_masters(warehouse, write_bank_tables(tmp_path / "masters", master_data))
    owners_df = get_or_build_owners(warehouse).select("card_num", "client_id")
    assert collect_rows(owners_df) == [("old", "client")]
    assert "Join" not in owners_df._jdf.queryExecution().executedPlan().toString()

    warehouse.publish(CARDS, "corrected", frame(spark, CARDS, [("new", "account")]))
    assert collect_rows(
        get_or_build_owners(warehouse).select("card_num", "client_id")
    ) == [("new", "client")]


def test_work_folders_use_checkpoint_dir_and_require_it_on_a_cluster(spark):
    assert new_work_folder_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder_path(cluster_session, "job")


def test_catalog_tables_are_populated_once_by_column_name_and_isolated_per_source(
    spark, tmp_path
):
    source_dir = str(tmp_path / "source")
    schemas = set()
    for passport in ("first", "second"):
        df = frame(spark, BLACKLIST, [(passport, date(2024, 1, 1))]).select(
            "entry_dt", "passport_num"
        )
        schemas.add(schema := catalog.resolve_schema_name(spark, source_dir))
        catalog.install_schema(
            spark, schema, source_dir, str(tmp_path), {BLACKLIST: df}
        )
    assert schemas == {schema} and collect_rows(
        spark.table(f"{schema}.{BLACKLIST.name}")
    ) == [("first", date(2024, 1, 1))]
    assert catalog.resolve_schema_name(spark, str(tmp_path / "other")) != schema
    with pytest.raises(catalog.SchemaInUseError):
        catalog.register_external_tables(
            Warehouse(spark, str(tmp_path / "other")), schema, {}
        )


def test_external_tables_match_current_warehouse_rows(spark, tmp_path):
    initial_dir = write_bank_tables(
        tmp_path / "opening", {BLACKLIST: [("opening",)], CARDS: [("opening",)]}
    )
    warehouse = Warehouse(spark, str(tmp_path / "ware house"), initial_dir)
    for load_id in "012":
        catalog.register_external_tables(
            warehouse, "live_rows", {"appended": BLACKLIST, "replaced": CARDS}
        )
        assert_same_rows(
            collect_rows(spark.table("live_rows.appended").drop("load_id")),
            collect_rows(warehouse.read(BLACKLIST)),
        )
        assert collect_rows(spark.table("live_rows.replaced")) == collect_rows(
            warehouse.read(CARDS)
        )
        warehouse.publish_all(
            load_id,
            {table: frame(spark, table, [(load_id,)]) for table in (BLACKLIST, CARDS)},
        )
        warehouse.compact(BLACKLIST)
    assert warehouse.read_load(BLACKLIST, "0").count() == 1


class DuplicateWriteDatabase(Database):
    """Database that writes every row twice to simulate tasks being retried after they commit."""

    def _send(self, df, table):
        super()._send(df, table)
        super()._send(df, table)


def test_export_preserves_values_and_tolerates_task_retries(spark, tmp_path):
    batch_date = date(2024, 3, 10)
    rows = [
        (
            "007",
            datetime(2024, 3, 10, 2, 30, 0, 1),
            Decimal("-0.10"),
            "",
            "я" * 128,
            "OK ",
            None,
            batch_date,
        )
    ] * 2
    rows += [
        (*[None] * 7, batch_date),
        *((*[None] * 6, "\U0001f4b3" * n, date(2024, 3, 20)) for n in (64, 65, 128)),
    ]
    overlong_rows = [
        (*[None] * 6, text, batch_date)
        for text in ("x" * 128 + " ", "\U0001f4b3" * 129)
    ]
    staged_df = frame(spark, STAGED_TRANSACTIONS, rows + overlong_rows)
    database = DuplicateWriteDatabase.embedded(spark, str(tmp_path))
    for _ in range(2):
        database.append("export", staged_df.filter(~too_long(staged_df)))
    assert_same_rows(
        collect_rows(database.read("export", [batch_date, date(2024, 3, 12)])), rows * 2
    )


def test_export_quarantines_overlong_rows_without_truncation(
    spark, tmp_path, warehouse, monkeypatch
):
    valid_row, overlong_row = (
        (*[None] * 6, "x" * length, date(2024, 3, 10)) for length in (128, 129)
    )
    monkeypatch.setattr(Warehouse, "for_run", lambda *_: warehouse)
    data_dir = write_bank_tables(
        tmp_path / "bank",
        {STAGED_TRANSACTIONS: [valid_row, overlong_row, overlong_row]},
    )
    assert collect_rows(queries.export_staging_to_database(spark, data_dir)) == [
        valid_row
    ]
    assert collect_rows(warehouse.read(queries.OVERLONG_ROWS)) == [
        overlong_row,
        overlong_row,
    ]
