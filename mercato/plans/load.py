"""Loading the eight warehouse tables: build, check, stage, commit; append; resume.

``load_warehouse`` is the whole job.  The shared fact rows (the sales and
payments rows before their quarantine split) are checkpointed once into the
session's checkpoint folder, because each feeds two tables and each table's
running ids read it twice; everything else is built lazily.  Each table is
written into its own version folder, the validation gate runs over the
written folders, and only a load whose primary keys all hold is committed,
dimensions first, then facts, then quarantine tables.

Runs are identified by a ``run_id``.  Re-running a run that stopped part way
keeps the tables it had already written (the load log says so) and rebuilds
the rest; a version folder is always written whole with ``overwrite``, so a
half-written attempt is replaced, never appended to.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.checks import count_pk_violations
from mercato.operators.keys import dense_ids, pack_ids, unpack_ids
from mercato.operators.quarantine import quarantine_split
from mercato.plans import model
from mercato.plans.quality import validation_gate
from mercato.schemas import LOAD_ORDER, SOURCE_NAMES, WAREHOUSE
from mercato.session import delete_on_exit, scratch_path
from mercato.sources.catalog import (
    WarehouseTarget,
    commit_version,
    create_tables,
    finished_tables,
    log_event,
    log_events,
    write_version,
)
from mercato.sources.csv import MISSING_WORDS, ingest_csv
from mercato.sources.tables import Sources, load_sources, packed_sources


class LoadRefused(RuntimeError):
    """The validation gate found repeated or null primary keys; nothing was replaced."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        super().__init__(f"load refused, primary key violations: {violations}")
        self.violations = violations


class LoadInterrupted(RuntimeError):
    """The load stopped before every table was written (used for restart drills)."""


def table_builders(spark: SparkSession, src: Sources, needed: set[str]) -> dict[str, Callable[[], DataFrame]]:
    """Lazy builders of the eight tables, with packed ids; shared fact rows are checkpointed only if needed."""
    src = packed_sources(src)
    c = model.conform(src)
    cache: dict[str, tuple[DataFrame, DataFrame]] = {}

    def sales() -> tuple[DataFrame, DataFrame]:
        if "sales" not in cache:
            cache["sales"] = model.split_sales(model.materialize(model.sales_rows(src, c)))
        return cache["sales"]

    def payments() -> tuple[DataFrame, DataFrame]:
        if "payments" not in cache:
            cache["payments"] = model.split_payments(model.materialize(model.payments_rows(src, c)))
        return cache["payments"]

    builders = {
        "dim_customers": lambda: model.dim_customers(src),
        "dim_orders": lambda: model.dim_orders(src),
        "dim_products": lambda: model.dim_products(src),
        "fato_payments": lambda: payments()[0],
        "fato_sales": lambda: sales()[0],
        "products_null": lambda: model.products_null(src),
        "sales_null": lambda: sales()[1],
        "payments_null": lambda: payments()[1],
    }
    return {k: v for k, v in builders.items() if k in needed}


def unnumbered_rows(src: Sources) -> dict[str, DataFrame]:
    """The written rows of the eight tables, with packed ids; facts and their quarantines carry their order instead of running ids."""
    src = packed_sources(src)
    c = model.conform(src)
    sales = quarantine_split(model.materialize(model.sales_rows(src, c)), model.SALES_CHECKED)
    payments = quarantine_split(model.materialize(model.payments_rows(src, c)), model.PAYMENTS_CHECKED)
    return {
        "dim_customers": model.materialize(model.dim_customers(src)),
        "dim_orders": model.materialize(model.dim_orders(src)),
        "dim_products": model.materialize(model.dim_products(src)),
        "fato_payments": payments[0],
        "fato_sales": sales[0],
        "products_null": model.materialize(model.products_null(src)),
        "sales_null": sales[1],
        "payments_null": payments[1],
    }


#: Tables staged by one thread, in order: each fact pair shares its checkpointed rows.
STAGING_GROUPS = (
    ("dim_customers",),
    ("dim_orders",),
    ("dim_products",),
    ("products_null",),
    ("fato_payments", "payments_null"),
    ("fato_sales", "sales_null"),
)


def stage_tables(
    spark: SparkSession,
    src: Sources,
    target: WarehouseTarget,
    run_id: str,
    stop_after: int | None = None,
) -> dict[str, tuple[str, int]]:
    """Write every table of ``run_id`` not yet staged into its version folder; return all staged ones.

    Independent tables are written by concurrent Spark jobs (one driver
    thread per group), so small dimensions do not wait behind the facts and
    the cluster stays busy.  Nothing is visible to readers until commit.
    """
    staged = finished_tables(spark, target, run_id, "staged")
    todo = [name for name in LOAD_ORDER if name not in staged]
    builders = table_builders(spark, src, set(todo))
    lock = threading.Lock()
    started = [0]

    def stage_group(group: tuple[str, ...]) -> None:
        for name in group:
            if name not in builders:
                continue
            with lock:
                if stop_after is not None and started[0] >= stop_after:
                    raise LoadInterrupted(f"stopped after {stop_after} tables of run {run_id}")
                started[0] += 1
            path, rows = write_version(builders[name](), target, name, run_id)
            with lock:
                log_event(spark, target, run_id, name, "staged", path, rows)
                staged[name] = (path, rows)

    with ThreadPoolExecutor(max_workers=len(STAGING_GROUPS)) as pool:
        futures = [pool.submit(stage_group, g) for g in STAGING_GROUPS]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return staged


def gate_violations(spark: SparkSession, staged: dict[str, tuple[str, int]]) -> list[tuple[str, str, int]]:
    """The fourteen checks over the written folders (a fourteen-row result)."""
    tables = {name: pack_ids(spark.read.parquet(path)) for name, (path, _) in staged.items()}
    return [(r["table_name"], r["check_name"], r["violations"]) for r in validation_gate(tables).collect()]


def load_warehouse(
    spark: SparkSession,
    src: Sources,
    target: WarehouseTarget,
    run_id: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Build, check and load the eight tables, replacing earlier contents.

    Returns (table_name, row_count) read back from the committed catalog
    tables.  Raises ``LoadRefused`` when a primary key repeats or is null;
    foreign-key misses are logged, not fatal.
    """
    run_id = run_id or uuid.uuid4().hex
    create_tables(spark, target)
    staged = stage_tables(spark, src, target, run_id, stop_after)
    checks = gate_violations(spark, staged)
    warnings = [(table, f"warning:{check}", "", count) for table, check, count in checks if check != "pk" and count]
    bad = [c for c in checks if c[1] == "pk" and c[2]]
    if bad:
        log_events(spark, target, run_id, warnings + [(table, "refused", "", count) for table, _, count in bad])
        raise LoadRefused(bad)
    committed = finished_tables(spark, target, run_id, "committed")
    events = []
    for name in LOAD_ORDER:
        path, rows = staged[name]
        if name not in committed:
            commit_version(spark, target, name, path)
            events.append((name, "committed", path, rows))
    log_events(spark, target, run_id, warnings + events)
    return table_counts(spark, target)


def store_warehouse(spark: SparkSession, src: Sources, target: WarehouseTarget) -> None:
    """Build and write the eight tables without checking their keys, for jobs that start from a stored warehouse."""
    create_tables(spark, target)
    staged = stage_tables(spark, src, target, uuid.uuid4().hex)
    for name in LOAD_ORDER:
        commit_version(spark, target, name, staged[name][0])


def load_csv_warehouse(spark: SparkSession, folder: str, target: WarehouseTarget) -> DataFrame:
    """Build and load the warehouse from the CSV exports in ``folder``; return the sales fact.

    Each of the six exports is one file or several, whose names and rows give the
    order of the rows; text may span lines.  Missing-value words count as null.
    A load that is refused replaces nothing.  Its sales fact is returned all the
    same, for an inspection of what stopped it.
    """
    typed = scratch_path(spark, "csv_typed")
    ingest_csv(spark, folder, typed, missing_words=MISSING_WORDS, multiline=SOURCE_NAMES)
    delete_on_exit(spark, typed)
    run_id = uuid.uuid4().hex
    try:
        load_warehouse(spark, load_sources(spark, typed), target, run_id)
    except LoadRefused:
        path, _ = finished_tables(spark, target, run_id, "staged")["fato_sales"]
        return spark.read.schema(WAREHOUSE["fato_sales"].schema).parquet(path)
    return spark.table(target.table("fato_sales"))


def table_counts(spark: SparkSession, target: WarehouseTarget) -> DataFrame:
    """(table_name, row_count) of the committed tables, counted from the catalog."""
    frames = [
        spark.table(target.table(name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in LOAD_ORDER
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# Append mode

#: Natural key of each table's rows: a row whose key is already present is refused.
BUSINESS_KEYS = {
    "dim_customers": ("customer_unique_id",),
    "dim_orders": ("customer_id",),
    "dim_products": ("product_id",),
    "fato_payments": ("order_id", "payment_type", "product_id"),
    "fato_sales": ("order_id", "product_id", "review_id"),
    "products_null": ("product_id", "product_category_name"),
    "sales_null": ("order_id", "product_id", "review_id"),
    "payments_null": ("order_id", "payment_type", "product_id"),
}

RUNNING_IDS = {
    "fato_payments": "payments_id",
    "fato_sales": "sales_id",
    "products_null": "products_null_id",
    "sales_null": "sales_null_id",
    "payments_null": "payments_null_id",
}

#: Order of the rows that have no running ids yet.
ROW_ORDER = {
    "fato_payments": model.PAYMENTS_ORDER,
    "fato_sales": model.SALES_ORDER,
    "sales_null": model.SALES_ORDER,
    "payments_null": model.PAYMENTS_ORDER,
}

APPEND_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("existing_rows", T.LongType()),
        T.StructField("appended_rows", T.LongType()),
        T.StructField("refused_rows", T.LongType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def new_rows(fresh: DataFrame, existing: DataFrame, name: str) -> DataFrame:
    """Rows whose key is absent from ``existing``, numbered after its running ids in the order of their own or in input order."""
    keys = BUSINESS_KEYS[name]
    present = existing.select(*keys)
    kept = fresh.join(present, [fresh[k].eqNullSafe(present[k]) for k in keys], "left_anti")
    id_col = RUNNING_IDS.get(name)
    if id_col:
        offset = existing.agg(F.max(id_col)).first()[0] or 0
        # Written, as numbering reads the rows twice.
        kept = model.materialize(kept.withColumnRenamed(id_col, "_old_id"))
        order = ["_old_id"] if "_old_id" in kept.columns else ROW_ORDER[name]
        kept = dense_ids(kept, "_new", order).withColumn(id_col, F.col("_new") + F.lit(offset)).drop("_new", *order)
    return kept


def append_warehouse(spark: SparkSession, src: Sources, target: WarehouseTarget, run_id: str | None = None) -> DataFrame:
    """Append a new build to the committed tables: present keys refused, running ids continued.

    New rows that repeat a primary key among themselves raise ``LoadRefused``
    before any table changes.

    Each table's append is one Spark write job (committed whole or not at
    all) and is logged; re-running the same ``run_id`` skips tables already
    appended, so no row is added twice.
    """
    run_id = run_id or uuid.uuid4().hex
    done = finished_tables(spark, target, run_id, "appended")
    fresh = unnumbered_rows(src) if set(LOAD_ORDER) - set(done) else {}
    report, new = [], {}
    for name in fresh.keys() - done.keys():
        new[name] = model.materialize(new_rows(fresh[name], pack_ids(spark.table(target.table(name))), name))
    repeated = [(name, "pk", count_pk_violations(rows, WAREHOUSE[name].primary_key).first()[0]) for name, rows in new.items()]
    if any(count for _, _, count in repeated):
        raise LoadRefused([found for found in repeated if found[2]])
    for name in LOAD_ORDER:
        table = spark.table(target.table(name))
        if name in done:
            report.append((name, None, done[name][1], None, table.count()))
            continue
        existing_rows = table.count()
        kept = new[name]
        appended = kept.count()
        refused_rows = fresh[name].count() - appended
        unpack_ids(kept).select(*[F.col(c).cast(t) for c, t in WAREHOUSE[name].columns]).write.insertInto(target.table(name))
        spark.sql(f"REFRESH TABLE {target.table(name)}")
        log_event(spark, target, run_id, name, "appended", "", appended)
        report.append((name, existing_rows, appended, refused_rows, existing_rows + appended))
    return spark.createDataFrame(report, APPEND_SCHEMA)
