"""Train, score, explain and keep tables current from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from spyhop.entities.labels import ValueTiers
from spyhop.entities.population import Population
from spyhop.evaluation.thresholds import Nudge
from spyhop.models.forest import ForestSettings
from spyhop.models.problems import Problem
from spyhop.models.saved import Model
from spyhop.periods import DateRange, Grain, RollingCalendar
from spyhop.plans import scoring
from spyhop.plans.comparison import VALIDATION_FRACTION, compare_models
from spyhop.plans.merging import DAILY
from spyhop.plans.reports import write_report
from spyhop.plans.rolling import train_and_score_monthly
from spyhop.plans.training import LabelPeriod, TrainingSettings, train
from spyhop.queries import all_queries
from spyhop.session import build_session
from spyhop.sources.database import Database
from spyhop.sources.destinations import CatalogTable, DatabaseTable
from spyhop.sources.label_files import ingest_label_lines, read_label_lines
from spyhop.sources.store import TableStore
from spyhop.sources.tables import SCHEMAS, RawTables
from spyhop.streaming.daily import maintain_daily_transactions
from spyhop.streaming.milestones import MILESTONE_TIMES, track_milestones
from spyhop.streaming.sources import read_landing_stream
from spyhop.streaming.values import USER_VALUES, maintain_value_labels
from spyhop.streaming.windows import RELEASED, release_window_features

_DEFAULTS = TrainingSettings()

# By name: the streaming job, the raw table that it reads and the table that it keeps.
_STREAMS = {
    "daily": (maintain_daily_transactions, "trades", DAILY),
    "milestones": (track_milestones, "app_events", MILESTONE_TIMES),
    "values": (maintain_value_labels, "trades", USER_VALUES),
    "features": (release_window_features, "trades", RELEASED),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spyhop").setLevel(logging.INFO)
    options.run(options)


def _train(options: argparse.Namespace) -> None:
    """Choose features, fit a model on a range of signups and save it."""
    period = (
        LabelPeriod(options.label_days, options.run_date)
        if options.label_days
        else None
    )
    tables = _load_raw_tables(options)
    settings = _build_training_settings(options)
    training = train(
        tables,
        _get_signup_range(options),
        options.model,
        settings,
        options.labels,
        period,
    )
    if training.model is None:
        raise SystemExit("no model was saved: these signups give nothing to learn")
    for place, feature in enumerate(training.model.features, start=1):
        print(f"{place:2d}. {feature.label}")
    if options.report:
        nudge = Nudge(options.nudge_revenue, options.nudge_cost)
        report = write_report(training, options.report, nudge)
        print(f"report in {options.report}: {', '.join(report)}")


def _compare(options: argparse.Namespace) -> None:
    """Compare forests of three depths with boosted trees, and save the best whale model."""
    settings = replace(
        _build_training_settings(options), validation_share=VALIDATION_FRACTION
    )
    training = train(
        _load_raw_tables(options), _get_signup_range(options), settings=settings
    )
    compared = compare_models(training, options.model)
    compared.select("candidate", "validation_auc", "chosen").distinct().show()


def _score(options: argparse.Namespace) -> None:
    """Score a range of signups with a saved model."""
    tables = _load_raw_tables(options)
    table = None
    if options.table and options.database:
        table = DatabaseTable(
            Database.from_file(tables.spark, options.database), options.table
        )
    elif options.table:
        table = CatalogTable(tables.spark, options.table)
    delivery = scoring.score(
        tables,
        Model.load(tables.spark, options.model),
        _get_signup_range(options),
        run_date=options.run_date,
        csv_folder=options.csv,
        table=table,
        threshold=options.threshold,
    )
    print(
        f"{delivery.records.count()} users scored, {delivery.rows_written} rows appended"
    )


def _backfill(options: argparse.Namespace) -> None:
    """Score every user with a saved model and store the scores by signup month."""
    tables = _load_raw_tables(options)
    scores = scoring.backfill(
        tables, Model.load(tables.spark, options.model), options.output
    )
    print(f"{scores.count()} scores in {options.output}")


def _explain(options: argparse.Namespace) -> None:
    """Write the reasons for the predictions of a range of signups."""
    tables = _load_raw_tables(options)
    model = Model.load(tables.spark, options.model)
    reasons = scoring.explain_signups(
        tables, model, _get_signup_range(options), options.output, options.fit
    )
    print(f"{reasons.count()} reasons in {options.output}")


def _rolling(options: argparse.Namespace) -> None:
    """Retrain for each of a run of months and score its signups; resumes where it stopped."""
    predictions = train_and_score_monthly(
        _load_raw_tables(options),
        RollingCalendar(options.first_month, options.last_month),
        options.output,
        _build_training_settings(options),
        run_date=options.run_date,
        redo=options.redo,
    )
    print(f"{predictions.count()} predictions in {options.output}")


def _stream(options: argparse.Namespace) -> None:
    """Bring a stored table up to date with the files that have landed since the last run."""
    job, source, table = _STREAMS[options.job]
    tables = _load_raw_tables(options)
    arrivals = read_landing_stream(
        tables.spark, options.landing, SCHEMAS[source], options.batch_files
    )
    population = Population(tables["app_users"], hot_users=options.hot_user)
    job(arrivals, population, options.output).awaitTermination()
    rows = TableStore(tables.spark, options.output).read(table).count()
    print(f"{rows} rows in the table {table.name} of {options.output}")


def _labels(options: argparse.Namespace) -> None:
    """Sort the lines of uploaded label files into typed labels and a quarantine."""
    lines = ingest_label_lines(
        read_label_lines(build_session(), options.uploads), options.output
    )
    valid, invalid = lines.selectExpr(
        "count_if(is_valid)", "count_if(NOT is_valid)"
    ).first()
    print(f"{valid} labels and {invalid} quarantined lines in {options.output}")


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its result or write it as Parquet."""
    result = all_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _load_raw_tables(options: argparse.Namespace) -> RawTables:
    spark = build_session()
    if options.data:
        return RawTables.in_folder(spark, options.data)
    if options.catalog:
        return RawTables.in_catalog(spark, options.catalog)
    return RawTables.in_database(Database.from_file(spark, options.database))


def _get_signup_range(options: argparse.Namespace) -> DateRange:
    return DateRange(options.first_day, options.last_day)


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        problem=options.problem,
        observed_days=options.observed_days,
        cohort_size=options.cohort_size or None,
        grain=options.grain,
        cohort_totals=options.cohort_totals,
        tiers=ValueTiers(options.medium_value, options.high_value),
        kept_features=options.features,
        forest=ForestSettings(options.trees, options.max_depth, seed=options.seed),
        explainable=options.explainable,
        seed=options.seed,
    )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spyhop", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *groups: Callable) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for add_options in groups:
            add_options(subparser)
        return subparser

    add = command(
        _train, _add_signups, _add_source, _add_model, _add_settings
    ).add_argument
    add("--labels", metavar="PATH", help="label files to use instead of fees to date")
    add(
        "--label-days",
        type=int,
        help="label by the fees of so many days after the observed ones",
    )
    add(
        "--run-date",
        type=date.fromisoformat,
        help="the date by which those must be over; today",
    )
    add("--report", metavar="FOLDER", help="a new folder for the model's report")
    add(
        "--nudge-revenue",
        type=float,
        default=Nudge.revenue,
        help="the gain from a nudged whale",
    )
    add(
        "--nudge-cost",
        type=float,
        default=Nudge.cost,
        help="the cost of nudging a user",
    )

    command(_compare, _add_signups, _add_source, _add_model, _add_settings)

    add = command(
        _score, _add_signups, _add_source, _add_model, _add_run_date
    ).add_argument
    add(
        "--csv",
        metavar="FOLDER",
        help="write the records here, in a folder named for the range",
    )
    add(
        "--table",
        help="append the records to this table of the database or of Spark's catalog",
    )
    add("--threshold", type=float, help="deliver decisions at this whale threshold")

    command(_backfill, _add_source, _add_model, _add_output)

    add = command(
        _explain, _add_signups, _add_source, _add_model, _add_output
    ).add_argument
    add(
        "--fit",
        action="store_true",
        help="add each explanation's intercept and R squared",
    )

    add = command(
        _rolling, _add_source, _add_output, _add_settings, _add_run_date
    ).add_argument
    add("first_month", type=_month, help="the first month to score, as YYYY-MM")
    add("last_month", type=_month, help="the last month to score")
    add(
        "--redo",
        type=_month,
        action="append",
        default=[],
        help="a finished month to run again",
    )

    add = command(_stream, _add_source, _add_output).add_argument
    add("job", choices=_STREAMS, help="what to keep current")
    add(
        "--landing",
        metavar="FOLDER",
        required=True,
        help="where new trades or events arrive",
    )
    add("--batch-files", type=int, help="the most files to take in one batch")
    add(
        "--hot-user",
        type=int,
        action="append",
        help="an account with very much activity",
    )

    add = command(_labels, _add_output).add_argument
    add("uploads", help="a CSV file or a folder of them")

    add = command(_query).add_argument
    add("name", choices=all_queries(), metavar="NAME")
    add(
        "--data",
        metavar="FOLDER",
        required=True,
        help="the folder of the Parquet tables",
    )
    add("--output", metavar="FOLDER", help="a new folder for the result")

    command(_queries)
    return parser


def _add_signups(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "first_day", type=date.fromisoformat, help="the first signup date"
    )
    parser.add_argument(
        "last_day", type=date.fromisoformat, help="the last signup date, included"
    )


def _add_source(parser: argparse.ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add("--data", metavar="FOLDER", help="read the raw tables from FOLDER/NAME.parquet")
    add("--catalog", metavar="NAMESPACE", help="read them from Spark's catalog")
    add(
        "--database", metavar="FILE", help="read them over JDBC, as this JSON file says"
    )


def _add_model(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", metavar="FOLDER", required=True, help="the model's folder"
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where results go"
    )


def _add_run_date(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="the records' date; today"
    )


def _add_settings(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("training settings")

    def add(flag: str, default: object, meaning: str, **details: object) -> None:
        group.add_argument(
            flag, default=default, help=f"{meaning} (default: {default})", **details
        )

    add(
        "--problem",
        _DEFAULTS.problem.value,
        "what to predict",
        choices=[p.value for p in Problem],
    )
    add(
        "--observed-days",
        _DEFAULTS.observed_days,
        "days of activity seen per user",
        type=int,
    )
    add(
        "--cohort-size",
        _DEFAULTS.cohort_size,
        "users drawn per cohort, 0 for all",
        type=int,
    )
    add(
        "--grain",
        _DEFAULTS.grain.value,
        "length of a cohort",
        choices=[g.value for g in Grain],
    )
    add(
        "--medium-value",
        _DEFAULTS.tiers.medium,
        "value from which a user is medium",
        type=float,
    )
    add(
        "--high-value",
        _DEFAULTS.tiers.high,
        "value from which a user is a whale",
        type=float,
    )
    add("--features", _DEFAULTS.kept_features, "features to keep", type=int)
    add("--trees", _DEFAULTS.forest.trees, "trees per forest", type=int)
    add("--max-depth", _DEFAULTS.forest.max_depth, "depth of a tree", type=int)
    add(
        "--seed",
        _DEFAULTS.seed,
        "seed of the draw, the split and the forests",
        type=int,
    )
    switch = argparse.BooleanOptionalAction
    add(
        "--cohort-totals",
        _DEFAULTS.cohort_totals,
        "allow cohort sums as features",
        action=switch,
    )
    add(
        "--explainable",
        _DEFAULTS.explainable,
        "save what 'explain' needs",
        action=switch,
    )
