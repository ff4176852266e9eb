"""Alerts for revisions that move a county into or out of primary care shortage.

The current value of a measure comes from the latest revision received so far, which is a running
maximum. Running maxima can be computed in parallel across tasks, so even a heavily skewed county
is never processed one revision at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.frames import union_by_name
from careatlas.operators.scans import OrderedGroups, Scan
from careatlas.plans.revisions.feed import VERSIONED_VALUE, filter_valid_revisions
from careatlas.plans.warehouse.panel import PANEL_KEY
from careatlas.session import rows_per_task, run_concurrently
from careatlas.sources.files import join_path
from careatlas.sources.scratch import materialize, temporary_steps
from careatlas.sources.tables import SCHEMAS, read_batches, write_batch
from careatlas.sources.upserts import UpsertTable
from careatlas.streaming.inbox import Inbox
from careatlas.vocabulary import DENSITY_MEASURES, PROVIDER_MEASURES, RELEASE

ALERT_TABLE = "shortage_alerts"
PENDING_REVISIONS_TABLE = "waiting_revisions"
ALERT_SCHEMA = (
    "revision_id BIGINT, county_fips_code STRING, release_year STRING, received_at TIMESTAMP, "
    "alert STRING, providers DOUBLE, population DOUBLE"
)
RESIDENTS_PER_PROVIDER = 1_000


def monitor_shortages(
    spark: SparkSession, panel: DataFrame, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Append an alert whenever a revision changes a county's shortage status; return all alerts.

    A county is in shortage while it has more than 1,000 residents per provider. On each startup,
    untracked counties and releases in ``panel`` are added to the state with their baseline values.
    Revisions for untracked keys stay pending until then, so a new release gets the same alerts as
    it would from a fresh stream. Files must reach the inbox in the order in which their revisions
    were received.
    """
    # Baseline values have a null timestamp, so they sort before any revision.
    baseline_df = panel.selectExpr(
        *PANEL_KEY,
        *[
            f"struct(timestamp(NULL) AS revised_at, bigint(NULL) AS revision_id, {m} AS new_value)"
            f" AS {m}"
            for m in DENSITY_MEASURES
        ],
    )
    path = join_path(output_dir, "watched_figures")
    state_table = UpsertTable(
        spark, path, baseline_df.schema, PANEL_KEY, partition_by=[RELEASE]
    )
    feed = filter_valid_revisions(inbox.read(spark, SCHEMAS["measure_revisions"]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state table is written last, so any batch committed to it is fully processed.
        if batch_id <= state_table.last_batch():
            return
        key_counts = materialize(batch_df.groupBy(*PANEL_KEY).count())
        # A county's timeline has one extra row for its stored state.
        fits_in_task = key_counts.where(
            F.col("count") >= rows_per_task(spark)
        ).isEmpty()
        scan_df = _scan_timeline(
            _build_revision_timeline(
                batch_df, state_table.read(touched_by=key_counts), fits_in_task
            )
        )
        pending_df = _select_pending_revisions(scan_df).select(batch_df.columns)
        run_concurrently(
            spark,
            lambda: write_batch(
                _select_alerts(scan_df), output_dir, ALERT_TABLE, batch_id
            ),
            lambda: write_batch(
                pending_df, output_dir, PENDING_REVISIONS_TABLE, batch_id
            ),
        )
        state_table.upsert(_select_final_figures(scan_df), batch_id)

    with temporary_steps(spark):
        _initialize_county_state(
            state_table, baseline_df, feed.schema.toNullable().toDDL(), output_dir
        )
    inbox.run(
        feed.where(f"measure_name IN {DENSITY_MEASURES}"),
        process_batch,
        output_dir,
        ALERT_TABLE,
    )
    return read_batches(spark, output_dir, ALERT_TABLE, ALERT_SCHEMA)


def _initialize_county_state(
    state_table: UpsertTable, baseline_df: DataFrame, feed_schema: str, output_dir: str
) -> None:
    """Insert baseline rows missing from the state table and apply their pending revisions."""
    version = state_table.next_version()
    if version == 0:
        state_table.replace(baseline_df)
        return
    missing_df = materialize(
        baseline_df.join(state_table.read(), list(PANEL_KEY), "left_anti")
    )
    if missing_df.isEmpty():
        return
    last_batch_id = state_table.last_batch()
    pending_df = read_batches(
        state_table.spark,
        output_dir,
        PENDING_REVISIONS_TABLE,
        feed_schema,
        last_batch_id,
    )
    scan_df = _scan_timeline(_build_revision_timeline(pending_df, missing_df))
    # A negative ID cannot collide with a micro-batch ID, and a retried startup reuses the same one.
    write_batch(_select_alerts(scan_df), output_dir, ALERT_TABLE, -version)
    state_table.upsert(_select_final_figures(scan_df))


def _build_revision_timeline(
    revisions: DataFrame, state_df: DataFrame, fits_in_task: bool = False
) -> OrderedGroups:
    """Build a timeline per county and release: stored state, then revisions in arrival order.

    Duplicate revisions do not affect a running maximum, but they cannot be split across slices.
    They are dropped unless ``fits_in_task`` says that each group fits in a task even with them.
    """
    changes = (revisions if fits_in_task else revisions.distinct()).selectExpr(
        *PANEL_KEY,
        "received_at",
        "revision_id",
        *[
            f"if(measure_name = '{m}', {VERSIONED_VALUE}, NULL) AS {m}"
            for m in DENSITY_MEASURES
        ],
    )
    timeline_df = union_by_name(
        [changes, state_df.withColumn("is_watched", F.lit(True))]
    )
    return OrderedGroups.of(
        timeline_df, PANEL_KEY, ["received_at", "revision_id"], fits_in_task
    )


def _scan_timeline(timeline: OrderedGroups) -> DataFrame:
    """Compute the measure values after each timeline row in one scan and materialize the result.

    Keep only rows that raise an ``alert``, end a tracked county's timeline, or hold a pending
    revision (``waiting``) for an untracked county.
    """

    def provider_count_sql(suffix: str) -> str:
        return " + ".join(
            f"coalesce({m}_{suffix}.new_value, 0)" for m in PROVIDER_MEASURES
        )

    def shortage_sql(suffix: str) -> str:
        capacity = f"{RESIDENTS_PER_PROVIDER} * ({provider_count_sql(suffix)})"
        return f"((population_{suffix}.new_value > {capacity}) IS TRUE)"

    state_columns = (*DENSITY_MEASURES, "is_watched")
    scanned = timeline.scan(
        **{f"{name}_before": Scan("max", name, "before") for name in state_columns},
        rows_before=Scan("sum", "1", "before"),
        rows_total=Scan("sum", "1", "all"),
        has_figures=Scan("max", "is_watched", "all"),
    )
    status_changed = (
        f"is_watched_before AND {shortage_sql('before')} <> {shortage_sql('after')}"
    )
    revision_cases = " ".join(
        f"WHEN {m} IS NOT NULL THEN struct('{m}' AS measure_name, {m}.new_value, {m}.revised_at)"
        for m in DENSITY_MEASURES
    )
    return materialize(
        scanned.rows()
        .selectExpr(
            "*", *[f"greatest({m}_before, {m}) AS {m}_after" for m in DENSITY_MEASURES]
        )
        .selectExpr(
            "revision_id",
            *PANEL_KEY,
            "received_at",
            *[f"{m}_after" for m in DENSITY_MEASURES],
            f"{provider_count_sql('after')} AS providers",
            f"CASE WHEN {status_changed} THEN if({shortage_sql('after')}, 'entered', 'left') END AS alert",
            "has_figures AND rows_before + 1 = rows_total AS is_final",
            f"CASE WHEN has_figures THEN NULL {revision_cases} END AS waiting",
        )
        .where("alert IS NOT NULL OR is_final OR waiting IS NOT NULL")
    )


def _select_alerts(scan_df: DataFrame) -> DataFrame:
    return scan_df.where("alert IS NOT NULL").selectExpr(
        "revision_id",
        *PANEL_KEY,
        "received_at",
        "alert",
        "providers",
        "population_after.new_value AS population",
    )


def _select_pending_revisions(scan_df: DataFrame) -> DataFrame:
    pending_df = scan_df.where("waiting IS NOT NULL")
    return pending_df.select("revision_id", *PANEL_KEY, "received_at", "waiting.*")


def _select_final_figures(scan_df: DataFrame) -> DataFrame:
    latest_value_exprs = [f"{m}_after AS {m}" for m in DENSITY_MEASURES]
    return scan_df.where("is_final").selectExpr(*PANEL_KEY, *latest_value_exprs)
