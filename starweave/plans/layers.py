"""Staging and operational-store layers.

Web tables are staged as the source's current image and appended to the
operational store with one stamp per run.  Store tables are staged with
their declared types and rules: rows breaking a rule go to a quarantine
table with the rule they broke and are never staged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp, timestamp_literal
from ..operators.dedupe import latest_per_key
from ..sources.ods import OperationalStore
from ..sources.settled import settled
from ..sources.tables import Table
from . import model


def source_image(read, name: str) -> DataFrame:
    """The source's current image of a web table.

    The latest row per key, except for tracks, whose image is the rows of
    the last load only (a track missing there has left the source).  Invoice
    tables keep the web channel only.
    """
    rows = read(name)
    if name in ("invoice", "invoice_line"):
        rows = rows.where(F.col("source_system") == model.WEB)
    if name == "track":
        last = rows.agg(F.max(model.STAMP)).first()[0]
        return rows.where(F.col(model.STAMP) == timestamp_literal(last)).distinct() if last else rows
    return latest_per_key(rows, list(model.SOURCE_KEYS[name]))


def stage_web_sources(read, spark: SparkSession, staging_root: str) -> dict[str, int]:
    """Overwrite one staging table per web source table with its image."""
    counts = {}
    for name in model.SOURCE_TABLES:
        table = Table(spark, f"{staging_root}/{name}")
        table.replace(source_image(read, name))
        counts[name] = table.last_write_rows
    return counts


def ods_append_snapshot(read_staged, ods: OperationalStore, run_ts: dt.datetime) -> dict[str, int]:
    """Append every staged table to the operational store, all with the same stamp."""
    stamp = timestamp_literal(run_ts)
    counts = {}
    for name in model.SOURCE_TABLES:
        rows = read_staged(name).withColumn(model.STAMP, stamp)
        counts[name] = ods.append(name, rows)
    return counts


# -- store staging ---------------------------------------------------------


def _rule_checks_invoice(rows: DataFrame) -> list[tuple[str, Column]]:
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in model.STORE_INVOICE_REQUIRED]
    checks.append(("bad_date", F.col("invoice_date").isNotNull() & parse_timestamp("invoice_date").isNull()))
    for col, limit in model.STORE_INVOICE_TEXT_LIMITS.items():
        checks.append((f"too_long:{col}", F.char_length(F.col(col)) > limit))
    return checks


def _rule_checks_line(rows: DataFrame) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in model.STORE_LINE_REQUIRED]


def broken_rules(rows: DataFrame, checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks (empty when it passes)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )


def store_staging_violations(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (table, rule, id) that breaks a store staging rule, with offending row counts.

    Rows are the store rows of every load, exact repeats once.  An id with
    two or more distinct rows breaks 'duplicate_key'.
    """
    parts = []
    for table_name, rows, id_col, checks in (
        ("invoice", invoices, "invoice_id", _rule_checks_invoice(invoices)),
        ("invoice_line", lines, "invoice_line_id", _rule_checks_line(lines)),
    ):
        distinct = rows.where(F.col("source_system") == model.STORE).distinct()
        per_rule = (
            distinct.select(F.col(id_col).alias("id"), F.explode(broken_rules(distinct, checks)).alias("rule"))
            .groupBy("rule", "id")
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        repeated = (
            distinct.groupBy(F.col(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("violations"))
            .where(F.col("violations") >= 2)
            .select(F.lit("duplicate_key").alias("rule"), "id", "violations")
        )
        parts.append(per_rule.unionByName(repeated).select(F.lit(table_name).alias("table_name"), "rule", "id", "violations"))
    return parts[0].unionByName(parts[1])


class StagingRulesBroken(ValueError):
    """Raised when store rows break a staging rule and the write must not happen."""


def block_on_violations(violations: DataFrame, sample: int = 20) -> None:
    """Refuse to go on when any staging rule is broken; the message lists a few violations."""
    found = violations.limit(sample).collect()
    if found:
        listed = ", ".join(f"{r.table_name}:{r.rule}:{r.id}" for r in found)
        raise StagingRulesBroken(f"store staging rules broken (first {len(found)}): {listed}")


@dataclass
class StoreStaging:
    invoices: DataFrame
    lines: DataFrame
    quarantined_invoices: DataFrame
    quarantined_lines: DataFrame
    counts: dict[str, int]


def split_store_rows(invoices: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Latest store rows split into staged invoices and lines, then quarantined invoices and lines.

    A quarantined row keeps all its source columns and the list of rules it
    breaks (``broken_rules``), so it can be repaired and staged again.
    """
    inv = latest_per_key(invoices.where(F.col("source_system") == model.STORE), ["invoice_id"])
    inv = inv.withColumn("broken_rules", broken_rules(inv, _rule_checks_invoice(inv)))
    ln = latest_per_key(lines.where(F.col("source_system") == model.STORE), ["invoice_line_id"])
    ln = ln.withColumn("broken_rules", broken_rules(ln, _rule_checks_line(ln)))
    good = F.size("broken_rules") == 0
    return (
        inv.where(good).withColumn("invoice_date", parse_timestamp("invoice_date")).select(*model.STORE_INVOICE.fieldNames()),
        ln.where(good).select(*model.STORE_INVOICE_LINE.fieldNames()),
        inv.where(~good),
        ln.where(~good),
    )


def stage_store_sources(
    invoices: DataFrame, lines: DataFrame, spark: SparkSession, staging_root: str, strict: bool = False
) -> StoreStaging:
    """Validate both store tables, quarantine failing rows, then replace both staging tables.

    With ``strict`` any violation (repeated ids included) stops the load
    before either staging table is touched.
    """
    if strict:
        block_on_violations(store_staging_violations(invoices, lines))
    good_inv, good_ln, bad_inv, bad_ln = split_store_rows(invoices, lines)
    # Both are read before either staging table changes, as they may come from there.
    staged_inv = settled(good_inv)
    staged_ln = settled(good_ln)
    tables = {
        name: Table(spark, f"{staging_root}/{name}")
        for name in ("quarantine/invoice", "quarantine/invoice_line", "invoice", "invoice_line")
    }
    written = [
        tables["quarantine/invoice"].replace(bad_inv),
        tables["quarantine/invoice_line"].replace(bad_ln),
        tables["invoice"].reload(staged_inv, model.STORE_INVOICE),
        tables["invoice_line"].reload(staged_ln, model.STORE_INVOICE_LINE),
    ]
    counts = {
        "extracted_invoices": invoices.where(F.col("source_system") == model.STORE).count(),
        "extracted_lines": lines.where(F.col("source_system") == model.STORE).count(),
        "staged_invoices": tables["invoice"].last_write_rows,
        "staged_lines": tables["invoice_line"].last_write_rows,
        "quarantined_invoices": tables["quarantine/invoice"].last_write_rows,
        "quarantined_lines": tables["quarantine/invoice_line"].last_write_rows,
    }
    return StoreStaging(written[2], written[3], written[0], written[1], counts)


def ods_reload_store_snapshot(
    staged_invoices: DataFrame, staged_lines: DataFrame, spark: SparkSession, store_ods_root: str, run_ts: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Replace the store operational copies with the staged rows, one stamp for both."""
    stamp = timestamp_literal(run_ts).alias(model.STAMP)
    inv = Table(spark, f"{store_ods_root}/invoice").replace(staged_invoices.select("*", stamp))
    ln = Table(spark, f"{store_ods_root}/invoice_line").replace(staged_lines.select("*", stamp))
    return inv, ln


def store_inputs_from_staged(invoices: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store invoices (with ``invoice_ts``) and sale lines from staged store tables."""
    inv = invoices.withColumn("invoice_ts", F.col("invoice_date"))
    head = inv.select(
        "invoice_id", "customer_id", "invoice_ts", "billing_address", "billing_city",
        "billing_state", "billing_country", "billing_postal_code",
    )
    sale_lines = lines.join(head, "invoice_id", "inner")
    return inv, sale_lines
