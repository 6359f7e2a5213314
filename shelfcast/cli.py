"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.config import (
    COMPACT_IDS,
    FORECAST_BLOCK,
    CleaningConfig,
    FeatureConfig,
    IdTypes,
    SalesBounds,
)
from shelfcast.plans import dense_stages
from shelfcast.plans.feature_table import (
    CsvInputs,
    FeatureTableConfig,
    run_feature_table,
)
from shelfcast.queries.catalog import available_queries
from shelfcast.session import build_session
from shelfcast.sources.sinks import write_csv, write_parquet
from shelfcast.sources.tables import SCORING_PAIRS, Tables

logger = logging.getLogger("shelfcast")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in available_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        exit_code = arguments.run(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except (OSError, ValueError) as error:
        logger.error("%s", error)
        exit_code = 1
    except Exception:
        logger.exception("the job failed")
        exit_code = 1
    logger.info(
        "finished with status %d after %.1f s", exit_code, time.monotonic() - start_time
    )
    return exit_code


def _run_feature_table(spark: SparkSession, arguments: argparse.Namespace) -> int:
    config = FeatureTableConfig(
        cleaning=CleaningConfig(
            extra_date_formats=tuple(arguments.date_format),
            years=tuple(arguments.years),
            exact_clip=not arguments.estimate_clip,
            strict=arguments.strict,
        ),
        bounds=SalesBounds(
            arguments.max_item_id, arguments.max_shop_id, arguments.max_block
        ),
        features=FeatureConfig(
            tuple(arguments.lags),
            tuple(arguments.windows),
            COMPACT_IDS if arguments.compact_ids else IdTypes(),
        ),
        multiline_sales=arguments.multiline_sales,
    )
    inputs = CsvInputs(
        arguments.sales, arguments.items, arguments.categories, arguments.shops
    )
    report = run_feature_table(
        spark, inputs, arguments.output, config, arguments.rejects
    )
    if report.table is not None:
        return 0
    failure = report.first_failure
    logger.error(
        "nothing was written: %d rows failed gate %s", failure.rows_failed, failure.name
    )
    return 1


def _run_dense_stages(spark: SparkSession, arguments: argparse.Namespace) -> int:
    tables = Tables(spark, arguments.data)
    pairs_path = arguments.scoring_file
    stages = dense_stages.DenseStages(tables, arguments.output)
    if arguments.source and arguments.stage in (None, dense_stages.REPAIRED):
        raise ValueError("--from needs a --stage that has an earlier one")
    if arguments.stage == dense_stages.REPAIRED:
        stages.repair()
    elif arguments.stage == dense_stages.DENSE:
        stages.build_dense(arguments.source)
    else:
        pairs_df = (
            SCORING_PAIRS.read_csv(spark, pairs_path)
            if pairs_path
            else tables.scoring_pairs
        )
        if arguments.stage == dense_stages.SCORING:
            stages.build_scoring(pairs_df, arguments.period, arguments.source)
        else:
            stages.run(pairs_df, arguments.period)
    return 0


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    query = available_queries()[arguments.name]
    query_params = inspect.signature(query).parameters
    cli_options = {"period": arguments.period, "dense_dir": arguments.dense_dir}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported_options := sorted(options.keys() - query_params):
        raise ValueError(
            f"{arguments.name} takes no {' or '.join(unsupported_options)}"
        )
    if "output_dir" in query_params:
        options["output_dir"] = arguments.output
    result_df = query(spark, arguments.data, **options)
    if arguments.output:
        (write_csv if arguments.csv else write_parquet)(
            result_df, f"{arguments.output}/result"
        )
    else:
        result_df.show(arguments.rows)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail sales jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    query = commands.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=available_queries(), metavar="NAME")
    query.add_argument("data", help="folder of input tables")
    query.add_argument(
        "--output", help="folder for the result and for all that the query writes"
    )
    query.add_argument(
        "--csv", action="store_true", help="write the result as CSV, not Parquet"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    query.add_argument(
        "--period", type=int, help="block to predict, for the scoring queries"
    )
    query.add_argument(
        "--dense-dir", help="output of an earlier build_dense_features, likewise"
    )

    stages = commands.add_parser(
        "dense-stages", help="repair sales, build dense features, score"
    )
    stages.set_defaults(run=_run_dense_stages)
    stages.add_argument("data", help="folder of input tables")
    stages.add_argument(
        "output", help="folder of the stages' tables; earlier ones are replaced"
    )
    stages.add_argument(
        "--stage", choices=dense_stages.STAGES, help="run only this stage"
    )
    stages.add_argument(
        "--from", dest="source", help="OUTPUT of the earlier stage, if elsewhere"
    )
    stages.add_argument(
        "--scoring-file", help="headed CSV of the pairs (default: those in DATA)"
    )
    stages.add_argument(
        "--period", type=int, default=FORECAST_BLOCK, help="block to predict"
    )

    job = commands.add_parser(
        "feature-table", help="build the feature table from four CSV inputs"
    )
    job.set_defaults(run=_run_feature_table)
    for name in CsvInputs._fields:
        job.add_argument(name, help=f"headed CSV file or folder of the {name}")
    job.add_argument(
        "output", help="folder of the Parquet table; earlier output is replaced"
    )
    job.add_argument(
        "--rejects", help="folder for failing rows (default: OUTPUT_rejects)"
    )
    job.add_argument(
        "--strict", action="store_true", help="write nothing if any row fails a gate"
    )
    job.add_argument(
        "--years", type=int, nargs=2, default=CleaningConfig.years, help="first, last"
    )
    job.add_argument(
        "--date-format", action="append", default=[], help="a further date pattern"
    )
    job.add_argument(
        "--estimate-clip", action="store_true", help="clip to estimated quantiles"
    )
    job.add_argument("--max-item-id", type=int, help="highest valid item id")
    job.add_argument("--max-shop-id", type=int, help="highest valid shop id")
    job.add_argument(
        "--max-block", type=int, default=SalesBounds.date_block_num, help="last block"
    )
    job.add_argument(
        "--lags", type=int, nargs="+", default=FeatureConfig.lags, help="in months"
    )
    job.add_argument(
        "--windows",
        type=int,
        nargs="+",
        default=FeatureConfig.windows,
        help="of trailing medians",
    )
    job.add_argument(
        "--compact-ids", action="store_true", help="store ids in 8 and 16 bits"
    )
    job.add_argument(
        "--multiline-sales", action="store_true", help="sales fields hold line breaks"
    )
    return parser
