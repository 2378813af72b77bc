"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from demandlab.errors import InputError
from demandlab.functions.clock import to_datetime
from demandlab.plans import analysis, backfill, deliveries, preparation, study, training
from demandlab.queries.catalog import get_reports
from demandlab.session import build_session
from demandlab.sources.guards import require_disjoint_paths
from demandlab.sources.tables import overwrite_table
from demandlab.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "prepare-panel": preparation.prepare_panel,
    "build-features": preparation.build_features,
    "audit-trips": preparation.audit_trips,
    "coerce-trips": preparation.coerce_trips,
    "backfill-panel": backfill.backfill_panel,
    "rebuild-days": backfill.rebuild_days,
    "merge-delivery": deliveries.merge_delivery,
    "train-count-models": training.train_count_models,
    "train-tree-models": training.train_tree_models,
    "training-run": training.training_run,
    "score-features": training.score_features,
    "forecast-hour": analysis.forecast_hour,
    "forecast-zones": analysis.forecast_zones,
    "segment-zones": analysis.segment_zones,
    "fit-zone-clusters": analysis.fit_zone_clusters,
    "assign-zone-clusters": analysis.assign_zone_clusters,
    "arima-outlook": analysis.store_arima_outlook,
    "replay-forecasts": analysis.replay_forecasts,
    "intervention-report": analysis.intervention_report,
    "study-effects": analysis.study_effects,
    "synthetic-control": analysis.synthetic_control,
    "synthetic-controls": analysis.synthetic_controls,
    "run-study": study.run_study,
    "follow-panel": streams.follow_panel,
    "follow-hotspots": streams.follow_hotspots,
    "follow-zone-features": streams.follow_zone_features,
    "follow-feed": streams.follow_feed,
    "follow-forecast-errors": streams.follow_forecast_errors,
    "follow-scores": streams.follow_scores,
}

# argparse settings for each job parameter. Unlisted parameters can only be set from Python.
OPTIONS: dict[str, dict] = {
    "data_dir": {"help": "folder that holds trips.parquet and the other input tables"},
    "trips_path": {"help": "raw Parquet trips, a file or a folder"},
    "feed_path": {"help": "Parquet messages of the live feed"},
    "log_path": {"help": "Parquet log of outside forecasts"},
    "studies_path": {"help": "Parquet table of studies and their event dates"},
    "study_zones_path": {
        "help": "Parquet table of the studies' treated and control zones"
    },
    "panel_path": {"help": "the stored demand panel"},
    "features_path": {"help": "the stored feature table"},
    "models_path": {"help": "folder in which each model is saved under its name"},
    "model_path": {"help": "one saved model"},
    "predictions_path": {"help": "where the predictions are stored"},
    "quarantine_path": {"help": "where rejected rows are stored"},
    "output_path": {"help": "where the job's results are stored"},
    "state_path": {"help": "where the stream keeps its progress; reuse it to resume"},
    "every": {
        "help": "look for new files at this interval, such as '1 minute', without end"
    },
    "cutoff": {"type": to_datetime, "help": "first moment of the holdout"},
    "event": {"type": to_datetime, "help": "first moment of the event"},
    "target": {"type": to_datetime, "help": "the hour to forecast"},
    "until": {"type": to_datetime, "help": "stop before this day"},
    "end": {"type": to_datetime, "help": "use the history before this moment"},
    "steps": {"type": int, "help": "number of observations to forecast"},
    "hours": {"type": int, "help": "number of hours to replay"},
    "bins": {
        "type": int,
        "help": "bins per feature that trees split between; more for more zones",
    },
    "days": {"type": to_datetime, "nargs": "+", "help": "the days to build anew"},
    "zone": {"type": int, "help": "the pickup zone"},
    "treated_zones": {
        "type": int,
        "nargs": "+",
        "help": "the zones where the event took place",
    },
    "control_zones": {"type": int, "nargs": "+", "help": "the zones to blend"},
    "train_share": {"type": float, "help": "share of each zone's series to train on"},
    "clusters": {"type": int, "help": "number of zone clusters"},
    "hotspots": {"type": int, "help": "number of hotspots"},
}


def _add_job_parser(subparsers: argparse.Action, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    job_parser = subparsers.add_parser(name, help=summary, description=description)
    job_parser.set_defaults(job=job)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name not in OPTIONS:
            continue
        option = dict(OPTIONS[parameter.name], dest=parameter.name)
        if parameter.default is inspect.Parameter.empty:
            option["required"] = True
        elif parameter.default is not None:
            option.update(
                default=parameter.default, help=f"{option['help']} [%(default)s]"
            )
        flag = parameter.name.removesuffix("_path").replace("_", "-")
        job_parser.add_argument(f"--{flag}", **option)
    job_parser.add_argument(
        "--save-result", dest="result_path", help="also store the whole result"
    )
    job_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print [20]"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and reports."""
    parser = argparse.ArgumentParser(
        "demandlab", description="Demand analytics by place and time."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_parser(subparsers, name, job)
    report = subparsers.add_parser(
        "report", help="Run a ready-made report on a data folder."
    )
    report_subparsers = report.add_subparsers(required=True, metavar="REPORT")
    for name, job in get_reports().items():
        _add_job_parser(report_subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result, and return the exit code."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    paths = [
        path.rstrip("/")
        for name, path in options.items()
        if name.endswith("_path") and path
    ]
    if len(set(paths)) < len(paths):
        parser.error(
            "no two paths may be the same, or an output would replace an input"
        )
    job = options.pop("job")
    result_path = options.pop("result_path")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("demandlab").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        require_disjoint_paths(spark, options | {"result_path": result_path})
        result = job(spark, **options)
        if result_path:
            result = overwrite_table(result, result_path)
    except InputError as error:
        print(f"demandlab: {error}", file=sys.stderr)
        return 1
    result.show(n_rows, truncate=False)
    return 0
