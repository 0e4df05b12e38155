"""Changing sales that are already stored.

Loads store a sale once and never look back. These jobs do: they take corrected
values from later files, try rejected lines again under wider rules, take whole
files back out, and apply corrected region labels. Each works out which sales
are concerned, checks only their lines again, and hands the facts they should
have to :meth:`Warehouse.restate`, which writes the touched months alone.

Every job can be stopped anywhere and run again, and a second run changes nothing.
Only landed files that are loaded and not withdrawn count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.operators.facts import (
    RAW_SALES_COLUMNS,
    LoadOptions,
    evaluate_lines,
    fact_columns,
    first_accepted_per_order,
    last_accepted_per_order,
    rejected_lines,
    with_fact,
)
from orrery.operators.profiling import repeated_sales
from orrery.operators.regions import AliasMap, JoinedAliases
from orrery.plans.warehouse import Warehouse
from orrery.session import materialize

def loaded_lines(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """The sale lines of files that are loaded and not withdrawn."""
    files = wh.table("load_log").select("load_file")
    if wh.exists("withdrawn_files"):
        files = files.join(wh.table("withdrawn_files"), "load_file", "left_anti")
    return sales.join(files, "load_file", "left_semi")


def apply_corrections(wh: Warehouse, sales: DataFrame, aliases: AliasMap | JoinedAliases, load_ts: dt.datetime,
                      options: LoadOptions = LoadOptions()) -> DataFrame:
    """Give every stored fact the values of its sale's accepted line from the latest file.

    A sale with a single line has nothing to correct, so only the others are checked again.
    Returns the stored facts and ``revised``, whether the sale's accepted lines ever differed.
    """
    lines = evaluate_lines(repeated_sales(loaded_lines(wh, sales)), wh.stored_lookups(aliases, options), keep=("arrived_at",))
    latest = materialize(last_accepted_per_order(lines), "latest")
    wanted = latest.select(*fact_columns(latest)).join(wh.stored_sales(latest), "order_id", "left_semi")
    wh.restate(materialize(wanted, "wanted"), load_ts)
    return wh.fact_rows().join(latest.select("order_id", "revised"), "order_id", "left").fillna(False, ["revised"])


def replay_rejects(wh: Warehouse, aliases: AliasMap | JoinedAliases, options: LoadOptions, load_ts: dt.datetime) -> DataFrame:
    """Try the rejected lines again under ``options``; store those that pass and whose sale has no fact yet.

    Stored lines leave the rejects, with their exact copies. The lines to move
    are written down before anything else, and struck off at the end, so a
    stopped move is finished by the next run. Returns the new facts.
    """
    _finish_replay(wh, load_ts)
    lines = evaluate_lines(loaded_lines(wh, wh.table("sales_rejects")), wh.stored_lookups(aliases, options), keep=("arrived_at",))
    passing = materialize(with_fact(lines).where(F.col("reject_reason").isNull()), "passing")
    facts = wh.not_stored(first_accepted_per_order(passing))
    stored = facts.select(F.col("order_id").alias("_sale"), F.struct(*fact_columns(facts)).alias("_stored"))
    moved = passing.join(stored, (F.col("sale_id") == F.col("_sale")) & (F.col("fact") == F.col("_stored")), "left_semi")
    wh.write_snapshot("replayed_lines", moved.select(*RAW_SALES_COLUMNS, "arrived_at", "fact"))
    replayed = materialize(wh.table("replayed_lines").select("fact.*").distinct(), "replayed")
    _finish_replay(wh, load_ts)
    return replayed


def _finish_replay(wh: Warehouse, load_ts: dt.datetime) -> None:
    """Store the lines that are written down as moving, as far as they aren't stored, and take them out of the rejects."""
    if not wh.exists("replayed_lines") or not wh.table("replayed_lines").limit(1).count():
        return
    moved = wh.table("replayed_lines")
    facts = moved.select("fact.*").distinct()
    wh.add_dates(facts.select(F.col("order_date").alias("full_date")), load_ts)
    wh.store_facts(wh.not_stored(facts), load_ts)
    months = facts.select(F.date_format("order_date", "yyyy-MM").alias("m")).distinct().collect()
    wh.refresh_monthly_sales(sorted(r["m"] for r in months))
    rejects, gone = wh.table("sales_rejects"), moved.select(*[F.col(c).alias(f"_{c}") for c in RAW_SALES_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RAW_SALES_COLUMNS]
    wh.write_snapshot("sales_rejects", rejects.join(gone, same, "left_anti"))
    wh.write_snapshot("replayed_lines", moved.limit(0))


def _due(wh: Warehouse, own: DataFrame, concerned: DataFrame, aliases: AliasMap | JoinedAliases, options: LoadOptions) -> tuple[DataFrame, DataFrame]:
    """The ``concerned`` sales' ``own`` lines, checked again, and the facts that these sales should have.

    A sale without an accepted line has a row without values.
    """
    lines = materialize(evaluate_lines(own, wh.stored_lookups(aliases, options), keep=("arrived_at",)), "concerned")
    wanted = concerned.select("order_id").join(first_accepted_per_order(lines), "order_id", "left")
    return lines, materialize(wanted, "wanted")


def withdraw_files(wh: Warehouse, sales: DataFrame, files: DataFrame, aliases: AliasMap | JoinedAliases,
                   load_ts: dt.datetime, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Take the landed ``files`` (column ``load_file``) back out, as if they had never arrived.

    No later load takes them. A sale whose fact came from one of them gets that of
    its earliest other file with an accepted line, if there is one. Returns the
    ``order_id`` of these sales.
    """
    new = files.select("load_file").distinct()
    if wh.exists("withdrawn_files"):
        new = new.join(wh.table("withdrawn_files"), "load_file", "left_anti")
    wh.append("withdrawn_files", materialize(new, "withdrawn"))
    gone = wh.table("withdrawn_files")
    concerned = materialize(wh.table("fact_sales").join(gone, "load_file", "left_semi").select("order_id"), "concerned-sales")
    # few of these sales have other lines: with their ids at hand, the feed's lines needn't be shuffled
    left = loaded_lines(wh, sales)
    ids = concerned.select(F.col("order_id").alias("sale_id"))
    again = materialize(left.select("sale_id").join(ids, "sale_id", "left_semi").distinct(), "ids-with-lines")
    _, wanted = _due(wh, left.join(again, "sale_id", "left_semi"), concerned, aliases, options)
    wh.restate(wanted, load_ts)
    wh.write_snapshot("sales_rejects", wh.table("sales_rejects").join(gone, "load_file", "left_anti"))
    return concerned


def realign_regions(wh: Warehouse, sales: DataFrame, aliases: AliasMap | JoinedAliases, options: LoadOptions,
                    load_ts: dt.datetime) -> DataFrame:
    """Apply the region corrections of ``options`` to sales already stored or rejected.

    Returns the ``order_id`` of all sales with a corrected label, and the
    ``old_region`` of their facts, null where they had none.
    """
    corrected = options.correction(F.col("region")).isNotNull()
    landed = loaded_lines(wh, sales)
    labelled = materialize(landed.where(corrected), "corrected-labels")
    concerned = labelled.select(F.col("sale_id").alias("order_id")).distinct()
    regions = wh.table("dim_region").select("region_key", F.col("region_name").alias("old_region"))
    stored = wh.table("fact_sales").select("order_id", "region_key").join(regions, "region_key").drop("region_key")
    before = materialize(concerned.join(stored, "order_id", "left"), "old-regions")
    # few of these sales have lines with other labels too: with their ids at hand, the feed's lines needn't be shuffled
    others = landed.where(~corrected)
    ids = before.select(F.col("order_id").alias("sale_id"))
    mixed = materialize(others.select("sale_id").join(ids, "sale_id", "left_semi").distinct(), "ids-with-other-labels")
    own = labelled.unionByName(others.join(mixed, "sale_id", "left_semi"))
    lines, wanted = _due(wh, own, before, aliases, options)
    wh.restate(wanted, load_ts)
    refused = rejected_lines(lines.where(corrected), keep=("arrived_at",)).withColumn("rejected_at", F.lit(load_ts).cast("timestamp"))
    others = wh.table("sales_rejects").where(~corrected)
    wh.write_snapshot("sales_rejects", others.unionByName(refused))
    return before
