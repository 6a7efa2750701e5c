"""Layer-by-layer warehouse builds, with data quality checks after each layer."""

import logging
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from tallyhouse.models.lineage import (
    ATTEMPTS_VIEW,
    INTERMEDIATE_VIEWS,
    STAGING_VIEWS,
    Models,
)
from tallyhouse.models.storing import materialize_tables
from tallyhouse.models.tables import MART_LAYER
from tallyhouse.quality import findings, suites
from tallyhouse.quality.checks import Check, TableReader
from tallyhouse.quality.findings import Changes
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layer:
    """A warehouse layer's views, materialized tables and data quality checks."""

    name: str
    checks: tuple[Check, ...]
    views: tuple[str, ...] = ()
    tables: tuple[Table, ...] = ()

    @property
    def results_table(self) -> Table:
        return Table(
            f"checks_{self.name}", f"Latest check results of the {self.name} layer."
        )

    @property
    def findings_table(self) -> Table:
        description = f"The days and ids that have violations in the {self.name} layer."
        return Table(f"findings_{self.name}", description)


RAW = Layer("raw", suites.RAW_CHECKS)
STAGING = Layer("staging", suites.STAGING_CHECKS, STAGING_VIEWS)
INTERMEDIATE = Layer(
    "intermediate", suites.INTERMEDIATE_CHECKS, (*INTERMEDIATE_VIEWS, ATTEMPTS_VIEW)
)
MART = Layer("mart", suites.MART_CHECKS, tables=MART_LAYER)

MODEL_LAYERS = {layer.name: layer for layer in (STAGING, INTERMEDIATE, MART)}


@dataclass(frozen=True)
class LayerOutcome:
    """A layer's saved check results (one row per check) and summary counts."""

    results: DataFrame
    checks_run: int
    checks_failed: int
    violations: int

    @property
    def passed(self) -> bool:
        return self.checks_failed == 0


def _summarize_results(results_df: DataFrame) -> LayerOutcome:
    violations = [row.violations for row in results_df.collect()]
    return LayerOutcome(
        results_df, len(violations), sum(map(bool, violations)), sum(violations)
    )


def read_recorded_outcome(layer: Layer, warehouse: Warehouse) -> LayerOutcome:
    """Read the saved outcome of the layer's most recent complete validation."""
    return _summarize_results(warehouse.read(layer.results_table))


def _make_table_reader(
    layer: Layer, models: Models, warehouse: Warehouse
) -> TableReader:
    """Return a reader that loads the layer's tables from storage and all other models as views."""
    tables = {table.name: table for table in layer.tables}

    @cache
    def read_table(name: str) -> DataFrame:
        return warehouse.read(tables[name]) if name in tables else models.named(name)

    return read_table


def check_layer(
    layer: Layer, models: Models, warehouse: Warehouse, changes: Changes | None = None
) -> LayerOutcome:
    """Run all of a layer's checks and save the results.

    Pass the ``changes`` since the last run to validate incrementally, with identical results.
    """
    read_table = _make_table_reader(layer, models, warehouse)
    if changes is None:
        findings_df = findings.find_violations(layer.checks, read_table)
    else:
        previous_df = warehouse.read(layer.findings_table)
        findings_df = findings.update_findings(
            previous_df, layer.checks, read_table, changes
        )
    findings_df = warehouse.publish(layer.findings_table, findings_df.hint("rebalance"))
    results_df = findings.totals(layer.checks, findings_df).coalesce(1)
    outcome = _summarize_results(warehouse.publish(layer.results_table, results_df))
    if not outcome.passed:
        log.warning(
            "%d checks of the %s layer failed", outcome.checks_failed, layer.name
        )
    return outcome


def publish_views(layer: Layer, models: Models) -> None:
    for view in layer.views:
        models.publish_view(view)


def build_layer(layer: Layer, models: Models, warehouse: Warehouse) -> LayerOutcome:
    """Publish a layer's views, replace its tables, and run its checks."""
    publish_views(layer, models)
    materialize_tables(models, warehouse, layer.tables)
    return check_layer(layer, models, warehouse)


def build_until_failure(
    models: Models, warehouse: Warehouse, start_at: Layer = STAGING
) -> DataFrame:
    """Build the layers in order, skipping all downstream layers once one fails its checks.

    A skipped layer's tables are left unchanged, so bad data never reaches the marts. To resume
    after a fix, pass the failed layer as ``start_at``. Upstream layers then reuse their saved
    results, and still block the build if those contain failures. Returns one row per layer,
    with the status ``passed``, ``failed`` or ``skipped``.
    """
    layers = list(MODEL_LAYERS.values())
    already_checked = layers[: layers.index(start_at)]
    report, blocked = [], False
    for layer in layers:
        if blocked:
            report.append((layer.name, "skipped", 0, 0, 0))
            continue
        if layer in already_checked:
            publish_views(layer, models)
            outcome = read_recorded_outcome(layer, warehouse)
        else:
            outcome = build_layer(layer, models, warehouse)
        blocked = not outcome.passed
        totals = (outcome.checks_run, outcome.checks_failed, outcome.violations)
        report.append((layer.name, "failed" if blocked else "passed", *totals))
    return warehouse.spark.createDataFrame(
        report,
        "layer string, layer_status string, checks_run bigint, checks_failed bigint, "
        "violations bigint",
    )
