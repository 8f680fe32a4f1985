"""Run a job from the command line: ``python -m penprint <job> --input FOLDER --output FOLDER``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from penprint.config import QUICK, RunConfig, read_settings
from penprint.errors import ConvergenceError, InputError, NotFittedError
from penprint.operators.predictions import expand_probs_to_columns
from penprint.plans import (
    attribution,
    blend,
    exploration,
    full_run,
    head,
    publishing,
    report,
    studies,
    trainers,
)
from penprint.runtime import release_intermediates
from penprint.sources.corpus import open_table
from penprint.sources.tables import read_stop_words


def _run_exploration(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Publish the exploration report."""
    return exploration.explore(
        spark, config.input_folder, config.output_folder, config.top_words
    )


def _run_ablation(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Compare TF-IDF alone with TF-IDF and the style features."""
    passages = open_table(spark, config.input_folder, "train_texts").texts
    stop_words = read_stop_words(spark, config.input_folder)
    return studies.ablate_style(
        passages,
        stop_words,
        config.output_folder,
        n_folds=config.n_folds,
        seed=config.seed,
    )


def _run_blend(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Blend the ensemble's and the boosted model's probabilities in the output folder."""
    submission, _ = blend.blend_submissions(
        spark, config.input_folder, config.output_folder, config.output_folder
    )
    return expand_probs_to_columns(submission.rows, submission.classes)


def _run_report(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Compare all out-of-fold probabilities in the output folder."""
    return report.report_metrics(
        spark, config.input_folder, config.output_folder, config.output_folder
    )


def _run_fit(spark: SparkSession, config: RunConfig) -> None:
    """Train one classifier on all labelled passages and save it in the output folder."""
    attribution.train_classifier(spark, config.input_folder, config.output_folder)


def _run_attribution(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Attribute the unlabelled passages with the classifier saved in the output folder."""
    return attribution.attribute(
        spark, config.input_folder, config.output_folder, config.output_folder
    )


def _predict(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Score the unlabelled passages with the ensemble, boosted models and blend saved in the output folder."""
    return attribution.predict_saved(
        spark, config.input_folder, config.output_folder, config.output_folder
    )


def _publish(spark: SparkSession, config: RunConfig) -> None:
    """Turn the stored probability tables into hand-off files, a blend and a comparison."""
    publishing.publish_results(spark, config.input_folder, config.output_folder)


JOBS: dict[str, Callable[[SparkSession, RunConfig], DataFrame | None]] = {
    "run": full_run.run_all,
    "explore": _run_exploration,
    "ensemble": trainers.train_ensemble,
    "boosted": trainers.train_boosted,
    "search": trainers.search_settings,
    "head": head.train_head,
    "ablate": _run_ablation,
    "blend": _run_blend,
    "report": _run_report,
    "fit": _run_fit,
    "attribute": _run_attribution,
    "predict": _predict,
    "publish": _publish,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "penprint", description="Authorship profiling and attribution on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument(
            "--input", dest="input_folder", help="folder with the text tables"
        )
        subparser.add_argument(
            "--output", dest="output_folder", help="folder for the results"
        )
        subparser.add_argument(
            "--config", help="TOML file with settings; the other options override it"
        )
        subparser.add_argument("--seed", type=int)
        subparser.add_argument("--folds", dest="n_folds", type=int)
        subparser.add_argument(
            "--quick",
            action="store_true",
            help="few trials and short boosting, for a first look",
        )
        if job is full_run.run_all:
            subparser.add_argument(
                "--no-head",
                dest="with_head",
                action="store_false",
                default=None,
                help="run without stored vectors",
            )
    return parser


def parse_args(argv: Sequence[str] | None = None) -> tuple[str, RunConfig]:
    """Parse command-line arguments into a job name and its configuration."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    config_path = options.pop("config")
    quick = options.pop("quick")
    overrides = {name: value for name, value in options.items() if value is not None}
    config = RunConfig.from_mapping(
        (read_settings(config_path) if config_path else {}) | overrides
    )
    return job, replace(config, budget=QUICK) if quick else config


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("penprint").setLevel(logging.INFO)
    try:
        job, config = parse_args(argv)
        result = JOBS[job](
            SparkSession.builder.appName(f"penprint {job}").getOrCreate(), config
        )
        if result is not None:
            result.show(truncate=False)
    except (ConvergenceError, InputError, NotFittedError) as error:
        print(f"penprint: {error}", file=sys.stderr)
        return 1
    finally:
        release_intermediates()
    print(f"Results are in {config.output_folder}.")
    return 0
