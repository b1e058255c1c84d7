"""Command line: ``python -m martcraft <job> --inputs <folder> [--store <folder>]``.

Jobs:

* ``run``: check the inputs, build and store the mart, write the four reports;
* ``mart``: check the inputs, build and store the mart only;
* ``snapshots``: store the mart as of the end of every month of the data span;
* ``merge``: merge the order feed into the stored mart, quarter by quarter of load time;
* ``stream``: keep the mart and reports current from order files landing in ``--feed``.

``--master`` defaults to the session's own (for example from ``spark-submit``).
"""

from __future__ import annotations

import argparse

from martcraft import schemas
from martcraft.plans import pipeline
from martcraft.session import build_session, checkpoint_dir
from martcraft.sources.raw import load_raw_tables, read_declared
from martcraft.sources.store import TableStore, store_for


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martcraft")
    parser.add_argument("job", choices=["run", "mart", "snapshots", "merge", "stream"])
    parser.add_argument("--inputs", required=True, help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--store", help="folder for stored tables and models (shared storage on a cluster)")
    parser.add_argument("--feed", help="folder where order files land, for the stream job")
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    store = TableStore(spark, args.store) if args.store else store_for(spark, args.inputs)
    if args.job == "run":
        pipeline.analytics_run(spark, args.inputs, store).show(truncate=False)
    elif args.job == "mart":
        print(pipeline.build_and_store_mart(spark, args.inputs, store).count(), "mart rows stored")
    elif args.job == "snapshots":
        from martcraft.plans.snapshots import monthly_snapshots, store_snapshots

        store_snapshots(store, monthly_snapshots(load_raw_tables(spark, args.inputs)))
    elif args.job == "merge":
        from martcraft.plans.incremental import IncrementalMart, merge_by_load_time

        feed = read_declared(spark, args.inputs, "market_orders", schemas.MARKET_ORDERS_LOADED)
        merged = merge_by_load_time(IncrementalMart(store, load_raw_tables(spark, args.inputs)), feed)
        print(merged.count(), "mart rows after the merge")
    else:
        from martcraft.streaming import start_mart_stream

        if not args.feed:
            parser.error("stream needs --feed")
        base = checkpoint_dir(spark) or f"{store.root}/_checkpoints"
        query = start_mart_stream(spark, args.feed, load_raw_tables(spark, args.inputs), store,
                                  f"{base}/martcraft-feed", run_once=False)
        query.awaitTermination()


if __name__ == "__main__":
    main()
