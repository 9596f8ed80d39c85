"""Run a job from the command line: ``python -m visitlore JOB --data-dir DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from visitlore.operators.encoders import DEFAULT_ENCODER, Encoder
from visitlore.operators.generators import CallPolicy, Generator, HttpGenerator
from visitlore.operators.matrices import load_matrix
from visitlore.operators.models import AdaptedEncoder, TunedEncoder, WordVectors
from visitlore.operators.onnx_encoder import OnnxEncoder
from visitlore.plans import (
    answering,
    evaluation,
    indexing,
    loading,
    messages,
    search,
    summaries,
    training,
)
from visitlore.session import build_session
from visitlore.sources.database import Database
from visitlore.sources.workspace import short_lived_results
from visitlore.streaming.subscription import Subscription

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    summaries,
    messages,
    indexing,
    search,
    answering,
    training,
    evaluation,
)
_PRIMITIVE_TYPES = {
    "str": str,
    "str | None": str,
    "int": int,
    "int | None": int,
    "float": float,
}

# CLI options for job parameters that are neither numbers nor strings.
_OPTIONS_BY_PARAMETER = {
    "encoder": {
        "--hashing": {"action": "store_true", "help": "the offline encoder"},
        "--onnx-dir": {"help": "a sentence encoder as model.onnx and tokenizer.json"},
        "--tuned-dir": {"help": "the weights that word_vector_finetune saved"},
        "--adapter-dir": {"help": "a tuned adapter to put on the encoder"},
    },
    "indexed": {
        "--indexed": {"action": "store_true", "help": "keep an approximate index too"}
    },
    "generator": {"--hosted-model": {"nargs": 2, "metavar": ("URL", "NAME")}},
    "policy": {
        "--calling-tasks": {"type": int, "help": "how many tasks call the model"},
        "--calls-per-task": {
            "type": int,
            "default": 1,
            "help": "how many calls each has open",
        },
    },
    "subscription": {
        "--kafka-servers": {
            "help": "read changes from Kafka instead of the data folder"
        },
        "--kafka-options": {
            "type": Path,
            "help": "a JSON file of options for Spark's reader",
        },
        "--every": {"help": "keep running, with a micro-batch at this interval"},
    },
    "database": {
        "--jdbc-url": {"required": True},
        "--jdbc-options": {
            "type": Path,
            "help": "a JSON file of options, for credentials",
        },
    },
}


def discover_jobs() -> dict[str, Job]:
    """Return the public job functions in ``visitlore.plans``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv``, looked up in ``offered`` (default: ``discover_jobs()``)."""
    offered = offered or discover_jobs()
    options = _build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("visitlore").setLevel(logging.INFO)
    spark = build_session()
    job = offered[options.job]
    job_kwargs = {
        name: _resolve_argument(name, spark, options)
        for name in inspect.signature(job).parameters
    }
    with short_lived_results(spark):
        result = job(
            spark,
            **{name: value for name, value in job_kwargs.items() if value is not None},
        )
        if options.result_dir:
            result.write.parquet(options.result_dir)
        else:
            result.show(truncate=60)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        "visitlore", description="Run one of the jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if arg_type := _PRIMITIVE_TYPES.get(parameter.annotation):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, type=arg_type, required=parameter.default is parameter.empty
                )
            for flag, settings in _OPTIONS_BY_PARAMETER.get(parameter.name, {}).items():
                subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--result-dir", help="a new folder for the result, not a preview"
        )
    return parser


def _resolve_argument(
    name: str, spark: SparkSession, options: argparse.Namespace
) -> object:
    """Resolve a job parameter from the CLI options, returning ``None`` to use its default."""
    match name:
        case "encoder":
            return _build_encoder(spark, options)
        case "generator":
            return _build_generator(options)
        case "policy":
            return CallPolicy(
                concurrent_calls=options.calls_per_task, tasks=options.calling_tasks
            )
        case "subscription":
            return Subscription(
                options.kafka_servers, options.every, _load_json(options.kafka_options)
            )
        case "database":
            return Database(options.jdbc_url, _load_json(options.jdbc_options))
    return getattr(options, name, None)


def _build_encoder(spark: SparkSession, options: argparse.Namespace) -> Encoder | None:
    encoder = DEFAULT_ENCODER if options.hashing or options.adapter_dir else None
    if options.onnx_dir:
        encoder = OnnxEncoder.distribute(spark, options.onnx_dir)
    elif options.tuned_dir:
        encoder = TunedEncoder(WordVectors(), load_matrix(spark, options.tuned_dir))
    if options.adapter_dir:
        encoder = AdaptedEncoder(encoder, load_matrix(spark, options.adapter_dir))
    return encoder


def _build_generator(options: argparse.Namespace) -> Generator | None:
    return HttpGenerator(*options.hosted_model) if options.hosted_model else None


def _load_json(path: Path | None) -> dict[str, str]:
    return json.loads(path.read_text()) if path else {}
