"""Run a predefined corpus query and write its result: ``python -m cartcast.llm <query> <tables> <output>``."""

import argparse
import inspect

from cartcast.llm import queries
from cartcast.runtime import build_session
from cartcast.sources.tables import store

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="cartcast.llm", description="Prepare text corpora for training."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("tables", help="folder of <table>.parquet")
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    store(
        QUERIES[args.query](build_session(f"cartcast {args.query}"), args.tables),
        args.output,
    ).show(truncate=40)
