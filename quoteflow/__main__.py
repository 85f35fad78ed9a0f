"""Run one quoteflow query over landed tables and write its result, or trade live until stopped.

    python -m quoteflow --list
    python -m quoteflow trade_orders /data/landed /data/out/trade_orders [--master local[8]]
    python -m quoteflow live /data/landed /data/live

The result is written as Parquet (``--format`` to change it) with mode
overwrite. ``--checkpoint-dir`` sets the shared folder the jobs write their
own outputs under (required on a cluster).

``live`` publishes quotes, accepts rule submissions and sends orders as vendor quotes and
submissions land in the table folders. It keeps its progress in the output folder; stop it
at any time and start it with the same folders to go on.
"""

from __future__ import annotations

import argparse
import signal
import sys
import threading
from collections.abc import Callable


def _queries() -> dict[str, Callable]:
    from quoteflow.plans import orders, quotes, reports, rules, vendor
    from quoteflow.streaming import averages, ingest, live
    from quoteflow.streaming import orders as order_streams
    found: dict[str, Callable] = {}
    for module in (quotes, vendor, rules, orders, reports, order_streams, averages, ingest, live):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", None) == module.__name__
                    and not name.startswith("_") and _takes_data_dir(fn)):
                found[name] = fn
    return found


def _takes_data_dir(fn: Callable) -> bool:
    import inspect
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "data_dir"]


def trade_live(data_dir: str, out: str, master: str | None, checkpoint_dir: str | None) -> int:
    """Trade live over what lands in ``data_dir``, until SIGINT (Ctrl-C) or SIGTERM."""
    from quoteflow import session
    from quoteflow.streaming import live
    # A job that never ends has to drop the checkpoints of finished micro-batches.
    spark = session.builder("quoteflow-live", master, checkpoint_dir,
                            spark__cleaner__referenceTracking__cleanCheckpoints="true").getOrCreate()
    _, query = live.start_landed(spark, data_dir, out)
    stopped = threading.Event()
    for name in (signal.SIGINT, signal.SIGTERM):
        signal.signal(name, lambda *_: stopped.set())
    while query.isActive and not stopped.wait(1):
        pass
    query.stop()
    if not stopped.is_set():
        query.awaitTermination()  # Raises what ended it.
    print("stopped; start again with the same folders to go on", file=sys.stderr)
    return 0


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m quoteflow", description=__doc__.splitlines()[0])
    p.add_argument("query", nargs="?")
    p.add_argument("data_dir", nargs="?")
    p.add_argument("out", nargs="?")
    p.add_argument("--list", action="store_true", help="list the queries")
    p.add_argument("--master")
    p.add_argument("--format", default="parquet")
    p.add_argument("--checkpoint-dir")
    a = p.parse_args(argv)
    queries = _queries()
    if a.list or not a.query:
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if a.query == "live" and a.data_dir and a.out:
        return trade_live(a.data_dir, a.out, a.master, a.checkpoint_dir)
    if a.query not in queries or not a.data_dir or not a.out:
        p.error("give a known query, the data folder and the output path")
    from quoteflow import session
    spark = session.builder(f"quoteflow-{a.query}", master=a.master, checkpoint_dir=a.checkpoint_dir).getOrCreate()
    queries[a.query](spark, a.data_dir).write.mode("overwrite").format(a.format).save(a.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
