"""Command line: run the warehouse loads against an operational store.

    python -m starweave refresh  --source DIR --warehouse DIR [--run-date YYYY-MM-DD]
    python -m starweave store    --source DIR --warehouse DIR
    python -m starweave history  --source DIR --warehouse DIR
    python -m starweave layers   --source DIR --warehouse DIR

``refresh`` rebuilds the web star, ``store`` adds the store channel's new
dates and facts since its last run (safe to rerun), ``history`` replays every track load into
the type-2 track dimension, ``layers`` takes every load not yet finished through
all layers.  Each prints the counts its loads report.  Later runs find the
tables through the cluster's metastore.  The session comes from ``spark-submit``/the environment; a local session is
started when none is configured.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from .jobs.loads import replay_track_history
from .plans.layered import LayeredWarehouse
from .plans.store_queue import load_store_sales, source_loads
from .plans.warehouse import Warehouse
from .session import apply_runtime_settings, build_session, shared_dir
from .sources.ods import SourceDir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starweave", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=("refresh", "store", "history", "layers"))
    parser.add_argument("--source", required=True, help="folder of the operational tables (<name>.parquet)")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    args = parser.parse_args(argv)
    spark = build_session("starweave")
    apply_runtime_settings(spark)
    shared_dir(spark)
    source = SourceDir(spark, args.source)
    if args.command == "layers":
        layered = LayeredWarehouse(spark, args.warehouse)
        layered.replay(source)
        for row in layered.counts().orderBy("load_stamp", "layer", "table_name").toLocalIterator():
            print(json.dumps(row.asDict(), default=str))
        return
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "refresh":
        reports = warehouse.refresh(source, args.run_date)
    elif args.command == "store":
        loads = source_loads(source)
        reports = load_store_sales(warehouse, source, loads[-1]) if loads else []
    else:
        reports = replay_track_history(spark, source.read, warehouse)
    for report in reports:
        print(json.dumps({"table": report.table, **report.counts}))


if __name__ == "__main__":
    main()
