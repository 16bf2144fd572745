"""Command-line interface with one subcommand per job, for scheduled and manual runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creditmart.analysis.stores import summarize_features
from creditmart.datamart import Datamart
from creditmart.features.loans import DEFAULT_DPD, DEFAULT_MOB
from creditmart.jobs import (
    applications,
    core,
    corrections,
    customers,
    exports,
    extended,
    labels,
    monthly,
)
from creditmart.jobs.landing import ingest_ledger_snapshot
from creditmart.jobs.scoring import score_dates
from creditmart.jobs.training import (
    TuningConfig,
    challenge_model,
    list_models,
    run_training,
)
from creditmart.modeling.bank import UnknownModelError
from creditmart.modeling.dataset import TRAIN_RATIO, TrainingWindow
from creditmart.queries.catalog import all_queries
from creditmart.run_dates import parse_run_date, month_starts
from creditmart.session import build_session
from creditmart.sources.raw import SourceCatalog
from creditmart.streaming import ledger as ledger_stream
from creditmart.streaming.arrivals import read_file_stream
from creditmart.streaming.customers import maintain_activity, maintain_financials
from creditmart.streaming.matching import match_labels_to_clicks
from creditmart.streaming.scoring import score_stream
from creditmart.streaming.sinks import await_all

log = logging.getLogger(__name__)

STREAMS = (
    "landing",
    "labels",
    "alerts",
    "financials",
    "activity",
    "matching",
    "scoring",
)

# Named option groups. Every command accepts the "common" group plus the groups it registers.
OPTIONS = {
    "common": {
        "--master": dict(help="Spark master URL, if not given to spark-submit"),
        "--show": dict(
            type=int, default=20, metavar="ROWS", help="result rows to print"
        ),
        "--output": dict(
            metavar="FOLDER", help="new folder for the whole result, as Parquet"
        ),
    },
    "mart": {
        "--mart": dict(required=True, metavar="FOLDER", help="root of the datamart")
    },
    "sources": {
        "--sources": dict(
            required=True, metavar="FOLDER", help="holds <table>.parquet or .csv"
        ),
        "--table": dict(
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="a table elsewhere",
        ),
    },
    "date": {
        "--snapshot-date": dict(required=True, type=parse_run_date, help="yyyy-MM-dd")
    },
    "dates": {
        "--snapshot-date": dict(
            type=parse_run_date, help="the one date to run, yyyy-MM-dd"
        ),
        "--start": dict(
            type=parse_run_date, help="run every month start from this month"
        ),
        "--end": dict(type=parse_run_date, help="through this date"),
    },
    "dpd": {
        "--dpd": dict(type=int, default=DEFAULT_DPD, help="days past due of a default")
    },
    "mob": {
        "--mob": dict(type=int, default=DEFAULT_MOB, help="month on book to observe")
    },
    "model": {
        "--model-name": dict(help="name in the model bank, if not the chosen model")
    },
    "incumbent": {"--incumbent": dict(help="the model to beat, if not the chosen one")},
    "resume": {
        "--resume": dict(
            action="store_true", help="record progress; skip finished dates"
        )
    },
    "profiles": {
        "--newest-profiles": dict(
            action="store_true", help="use the last date's for all dates"
        ),
        "--keep-identifiers": dict(
            action="store_true", help="store names and SSNs too"
        ),
    },
    "export": {"source_name": dict(choices=exports.EXPORT_SCHEMAS)},
    "query": {
        "query": dict(
            choices=all_queries(), metavar="QUERY", help="one of: %(choices)s"
        ),
        "--sources": dict(
            required=True, metavar="FOLDER", help="holds <table>.parquet or .csv"
        ),
    },
    "window": {
        "--train-date": dict(required=True, type=parse_run_date, help="yyyy-MM-dd"),
        "--fit-months": dict(
            type=int, default=TrainingWindow.fit_months, help="months to fit on"
        ),
        "--oot-months": dict(
            type=int, default=TrainingWindow.oot_months, help="months held out"
        ),
    },
    "training": {
        "--train-ratio": dict(
            type=float, default=TRAIN_RATIO, help="share of rows to learn from"
        ),
        "--trials": dict(
            type=int, default=TuningConfig.trials, help="settings to cross-validate"
        ),
        "--metric": dict(
            choices=("auc", "balanced_accuracy"), default=TuningConfig.metric
        ),
        "--max-trial-rows": dict(
            type=int, default=TuningConfig.max_trial_rows, help="rows per trial"
        ),
    },
    "stream": {
        "stream": dict(choices=STREAMS),
        "--arrivals": dict(
            required=True, metavar="FOLDER", help="holds one folder per table"
        ),
        "--format": dict(choices=("parquet", "csv"), default="parquet"),
        "--interval": dict(
            help="such as '5 minutes'; without it, drain the arrivals and stop"
        ),
        "--model-name": dict(default="", help="the model of the scoring stream"),
    },
}


class RunContext:
    """Parsed arguments and lazily initialized resources for one CLI invocation."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.args.master)

    @cached_property
    def mart(self) -> Datamart:
        return Datamart(self.spark, self.args.mart)

    @cached_property
    def sources(self) -> SourceCatalog:
        return SourceCatalog(self.spark, self.args.sources, dict(self.args.table))

    @cached_property
    def dates(self) -> Sequence[date]:
        snapshot_date = self.args.snapshot_date
        start = self.args.start
        end = self.args.end
        if snapshot_date and not (start or end):
            return [snapshot_date]
        if start and end and start <= end and not snapshot_date:
            return month_starts(start, end)
        raise ValueError(
            "give either --snapshot-date, or --start and an --end not before it"
        )

    @cached_property
    def window(self) -> TrainingWindow:
        months = (self.args.fit_months, self.args.oot_months)
        train_ratio = vars(self.args).get("train_ratio", TRAIN_RATIO)
        return TrainingWindow(self.args.train_date, *months, train_ratio)

    @cached_property
    def tuning(self) -> TuningConfig:
        return TuningConfig(
            self.args.trials, self.args.metric, self.args.max_trial_rows
        )

    def arrivals(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the incoming files for `table`."""
        return read_file_stream(
            self.spark, table, f"{self.args.arrivals}/{table}", self.args.format
        )


Command = Callable[[RunContext], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def register_command(name: str, *option_groups: str) -> Callable[[Command], Command]:
    """Register a function as subcommand `name`, with its docstring as the help text."""

    def decorator(handler: Command) -> Command:
        COMMANDS[name] = (handler, option_groups)
        return handler

    return decorator


@register_command("ingest", "sources", "mart", "date")
def _ingest(run: RunContext) -> None:
    """Ingest one ledger snapshot into the bronze layer."""
    ingest_ledger_snapshot(
        run.mart, run.sources.table("loan_ledger"), run.args.snapshot_date
    )


@register_command("labels", "sources", "mart", "dates", "dpd", "mob", "resume")
def _build_labels(run: RunContext) -> DataFrame:
    """Build the default label store."""
    backfill = (
        labels.resume_label_backfill if run.args.resume else labels.backfill_labels
    )
    backfill(
        run.mart,
        run.sources.table("loan_ledger"),
        run.dates,
        run.args.dpd,
        run.args.mob,
    )
    return labels.summarize_label_store(run.mart, run.dates).orderBy("run_date")


@register_command("relabel", "mart", "dates", "dpd", "mob")
def _relabel(run: RunContext) -> DataFrame:
    """Recompute labels for stored dates with a different label definition."""
    labels.redefine_labels(run.mart, run.dates, run.args.dpd, run.args.mob)
    return labels.summarize_label_store(run.mart, run.dates).orderBy("run_date")


@register_command("late-rows", "sources", "mart", "dates", "dpd", "mob")
def _reprocess_late_rows(run: RunContext) -> None:
    """Rebuild the label partitions affected by late-arriving ledger rows."""
    ledger, late_rows = run.sources.tables("loan_ledger", "ledger_late_rows").values()
    labels.rerun_late_dates(
        run.mart, ledger, late_rows, run.dates, run.args.dpd, run.args.mob
    )


@register_command("features", "sources", "mart", "dates", "mob")
def _build_features(run: RunContext) -> None:
    """Build the core feature store."""
    core.backfill_features(run.mart, run.sources, run.dates, run.args.mob)


@register_command("datamart", "sources", "mart", "dates", "dpd", "mob")
def _build_datamart(run: RunContext) -> DataFrame:
    """Build and audit the core feature and label stores."""
    counts = core.build_datamart(
        run.mart, run.sources, run.dates, run.args.dpd, run.args.mob
    )
    return counts.orderBy("run_date", "table_name")


@register_command("audit", "mart", "mob")
def _audit(run: RunContext) -> DataFrame:
    """Audit the stored core feature and label stores."""
    return core.audit_stores(run.mart, run.args.mob)


@register_command("labelled", "mart", "dates")
def _build_labelled_features(run: RunContext) -> None:
    """Join the core features to their loan labels and store the result."""
    core.store_labelled_features(run.mart, run.dates)


@register_command("extended", "sources", "mart", "dates", "mob", "profiles")
def _build_extended(run: RunContext) -> DataFrame:
    """Build and summarise the extended feature store."""
    features = extended.backfill_extended(
        run.mart,
        run.sources,
        run.dates,
        run.args.mob,
        point_in_time=not run.args.newest_profiles,
        keep_identifiers=run.args.keep_identifiers,
    )
    return summarize_features(features).orderBy("feature_name")


@register_command("extended-from-silver", "mart", "dates", "mob")
def _build_extended_from_silver(run: RunContext) -> None:
    """Build the extended feature store from the available silver tables."""
    extended.build_from_stored_silver(run.mart, run.dates, run.args.mob)


@register_command("cumulative", "sources", "mart", "dates", "mob")
def _build_cumulative(run: RunContext) -> None:
    """Build the extended feature store, carrying each loan forward to every later date."""
    extended.backfill_cumulative(run.mart, run.sources, run.dates, run.args.mob)


@register_command("monthly", "sources", "mart", "dates", "dpd", "mob")
def _monthly(run: RunContext) -> None:
    """Aggregate the daily feeds into the month-end feature and label stores."""
    monthly.backfill_monthly(
        run.mart, run.sources, run.dates, run.args.dpd, run.args.mob
    )


@register_command("corrections", "sources", "mart")
def _apply_corrections(run: RunContext) -> None:
    """Merge late-arriving rows into the keyed ledger, running the initial load if needed."""
    if not run.mart.keyed_ledger.dates():
        corrections.load_keyed_ledger(run.mart, run.sources.table("loan_ledger"))
    corrections.merge_corrections(run.mart, run.sources.table("ledger_late_rows"))


@register_command("customers", "sources", "mart")
def _upsert_customers(run: RunContext) -> None:
    """Upsert a batch of attribute versions into the current customers table."""
    customers.upsert_attributes(run.mart, run.sources.table("customer_attributes"))


@register_command("exports", "export", "sources", "mart")
def _load_exports(run: RunContext) -> None:
    """Load one source's CSV export, quarantining malformed lines."""
    exports.load_export(
        run.mart, run.sources.table("export_lines"), run.args.source_name
    )


@register_command("train", "sources", "mart", "window", "training")
def _train(run: RunContext) -> DataFrame:
    """Tune, evaluate and register a loan default model on the stored labels."""
    return run_training(
        run.mart, run.sources.table("clickstream"), run.window, run.tuning
    )


@register_command("challenge", "sources", "mart", "incumbent", "window", "training")
def _challenge(run: RunContext) -> DataFrame:
    """Train a challenger model and promote it if it beats the incumbent on its holdout set."""
    incumbent = run.args.incumbent or run.mart.models.chosen()
    clickstream = run.sources.table("clickstream")
    return challenge_model(run.mart, clickstream, incumbent, run.window, run.tuning)


@register_command("applications", "sources", "mart", "window", "dpd", "mob")
def _train_and_score_applications(run: RunContext) -> None:
    """Train a model and score all stored loans using point-in-time features at origination."""
    loans = run.mart.silver_ledger.read()
    label_def = (run.args.dpd, run.args.mob)
    dataset = applications.build_application_dataset(
        loans, run.sources, run.window, *label_def
    )
    model_name = applications.train_application_model(run.mart, dataset, run.window)
    applications.score_applications(run.mart, dataset, model_name)


@register_command("models", "mart")
def _list_models(run: RunContext) -> DataFrame:
    """List the registered models."""
    return list_models(run.mart).orderBy("model_version")


@register_command("score", "sources", "mart", "dates", "model")
def _score(run: RunContext) -> None:
    """Run batch scoring with a registered model and store the predictions."""
    model_name = run.args.model_name or run.mart.models.chosen()
    score_dates(run.mart, run.sources.table("clickstream"), run.dates, model_name)


@register_command("stream", "stream", "mart", "dates")
def _run_stream(run: RunContext) -> None:
    """Stream incoming files into a live table. Only 'matching' uses the date options."""
    mart = run.mart
    read_stream = run.arrivals
    interval = run.args.interval
    match run.args.stream:
        case "landing":
            await_all(
                *ledger_stream.ingest_ledger(mart, read_stream("loan_ledger"), interval)
            )
        case "labels":
            await_all(
                ledger_stream.maintain_labels(
                    mart, read_stream("loan_ledger"), interval
                )
            )
        case "alerts":
            await_all(
                ledger_stream.track_alerts(mart, read_stream("loan_ledger"), interval)
            )
        case "financials":
            await_all(
                maintain_financials(mart, read_stream("customer_financials"), interval)
            )
        case "activity":
            await_all(maintain_activity(mart, read_stream("daily_activity"), interval))
        case "matching":
            ledger = read_stream("loan_ledger")
            clicks = read_stream("clickstream")
            await_all(match_labels_to_clicks(mart, ledger, clicks, run.dates, interval))
        case "scoring":
            await_all(
                score_stream(
                    mart, read_stream("clickstream"), run.args.model_name, interval
                )
            )


@register_command("query", "query")
def _run_query(run: RunContext) -> DataFrame:
    """Run a predefined report or job for the standard run dates."""
    return all_queries()[run.args.query](run.spark, run.args.sources)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(prog="creditmart")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_groups) in COMMANDS.items():
        help_text = handler.__doc__
        subparser = subcommands.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=handler)
        for group in (*option_groups, "common"):
            for option, kwargs in OPTIONS[group].items():
                subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("creditmart").setLevel(logging.INFO)
    try:
        result = args.function(RunContext(args))
    except (FileNotFoundError, UnknownModelError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
