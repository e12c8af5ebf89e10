"""Command-line interface. A job's positional parameters become arguments and its keyword-only ones become options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from platewise.jobs import (
    exports,
    imports,
    merges,
    profiles,
    recommend,
    refresh,
    reports,
)
from platewise.plans.catalog import QUERIES
from platewise.session import start_session
from platewise.sources.filesystem import require_absent
from platewise.sources.outputs import keeping_outputs


def query(
    spark: SparkSession, name: str, tables: str, output: str, *, keep: str | None = None
) -> None:
    """Run a predefined query over a directory of tables and write its result as Parquet.

    With --keep, its models, reports, quarantined rows and stored tables are retained in the given
    directory, and rerunning a stream or merge resumes from that state.
    """
    require_absent(spark, output)
    with keeping_outputs(keep):
        QUERIES[name](spark, tables).write.parquet(output)


JOBS = (
    reports.word_count,
    reports.top_users,
    profiles.group_user_reviews,
    profiles.group_business_reviews,
    profiles.fit_spelling_model,
    profiles.clean_user_profiles,
    profiles.clean_business_profiles,
    profiles.clean_with_model,
    recommend.recommend_from_profiles,
    recommend.recommend_from_reviews,
    recommend.recommend_everyone,
    recommend.measure_sampling_loss,
    merges.merge_review_files,
    merges.merge_business_files,
    merges.refresh_user_term_counts,
    refresh.refresh_recommendations,
    imports.import_profiles,
    imports.load_name_directory,
    exports.export_tables,
    query,
)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_type_converter(annotation: object) -> Callable[[str], object]:
    """Return the argparse converter for a type annotation. Optional types also accept ``none``."""
    base_type, *optional = typing.get_args(annotation) or (annotation,)

    def value_or_none(text: str) -> object:
        return None if text.lower() == "none" else base_type(text)

    return value_or_none if optional else base_type


def _add_job_subcommand(subparsers: argparse.Action, job: Callable) -> None:
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=_get_doc_summary(job),
        description=inspect.getdoc(job),
    )
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option,
                type=_get_type_converter(parameter.annotation),
                default=parameter.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "platewise", description="Review-text analytics and restaurant recommendations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_job_subcommand(subparsers, job)
    subparsers.add_parser(
        "list-queries", help="Show what the query command can run."
    ).set_defaults(job=None)

    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    if job is None:
        print(
            "\n".join(
                f"{name:35}{_get_doc_summary(func)}" for name, func in QUERIES.items()
            )
        )
        return
    if job is query and args["name"] not in QUERIES:
        parser.error(f"there is no query named {args['name']}; see list-queries")
    try:
        job(start_session(f"platewise {job.__name__}"), **args)
    except FileExistsError as exc:
        parser.exit(1, f"{exc}\n")
