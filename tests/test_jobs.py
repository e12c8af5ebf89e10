"""Tests for the file-based jobs, run through the CLI on synthetic raw files."""

import pytest

from platewise.cli import main
from platewise.jobs import merges
from platewise.jobs.refresh import StoredRecommendations
from platewise.plans import sql_parts as sql
from platewise.plans.intake_sql import (
    MERGE_REVIEW_FILES_SQL,
    REFRESH_USER_TERM_COUNTS_SQL,
)
from platewise.plans.recommendations_sql import REFRESH_RECOMMENDATIONS_SQL
from platewise.sources.tables import read_tables
from tests.comparing import assert_matches_sql, read_output_lines, rows
from tests.made_up import BUSINESS_HEADER

RAW_FILES = {
    "reviews.csv": """review_id,user_id,business_id,stars,date,text
10,u1,b1,5,2020-01-01,"Tacos, ""salsa""
and more tcaos"
9,u1,b2,4,2020-01-01,Salsa
11,u2,b3,5,2020-01-01,Piza pasta
12,u2,b4,5,2020-01-01,pizzas
13,u3,b2,5,2020-01-01,taco pizza
14,u3,b4,4,2020-01-01,salsa pasta
15,u4,b1,1,2020-01-01,Cold
""",
    "businesses.csv": "business_id,name,is_open,categories\n"
    + "".join(
        f"b{i},{name},1,Restaurants\n"
        for i, name in enumerate(["Cantina", '"""Taco Town"""', "", "Deli"], 1)
    ),
    "users.csv": "user_id,name,review_count\nu1,Ada,998\nu2,Bo,1000\nu3,Cy,n/a\n",
    "training.txt": "The tacos, the pizza.\n",
    "words.txt": "salsa\npasta\npizzas\ntaco\nand\nmore\ncold\n",
}
EXPECTED_RECOMMENDATIONS = [
    '[Ada,u1,"Taco Town",b2]',
    "[Bo,u2,null,b3]",
    '[Cy,u3,"Taco Town",b2]',
]
SMALL_THRESHOLDS = {"n_reviews": 2, "min_reviews": 1, "fraction": None}


@pytest.fixture
def run(base_session, tmp_path):
    """Write the raw files to ``tmp_path`` and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    for name, content in RAW_FILES.items():
        (tmp_path / name).write_text(content)
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_word_count_and_top_users_reports(run, tmp_path):
    run("word-count @training.txt @counts")
    run("top-users @users.csv @top --k 2")
    assert read_output_lines(tmp_path / "counts") == [
        "(The,1)",
        "(pizza,1)",
        "(tacos,1)",
        "(the,1)",
    ]
    (part_file,) = (tmp_path / "top").glob("part-*")
    assert (
        part_file.read_text().replace('"', "")
        == "user_id,name,review_count\nu2,Bo,1000\nu1,Ada,998\n"
    )


@pytest.mark.parametrize(
    "command",
    [
        "word-count in",
        "top-users in",
        "group-user-reviews in",
        "group-business-reviews in in",
        "fit-spelling-model in in",
        "clean-user-profiles in in in",
        "clean-business-profiles in in in",
        "recommend-from-profiles in in in in",
        "recommend-everyone in",
        "clean-with-model in in",
        "measure-sampling-loss in",
        "import-profiles in in",
        "load-name-directory in in",
        "export-tables in",
        "query word_count in",
    ],
)
def test_rejects_existing_output_before_reading_input(run, tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="1"):
        run(f"{command} @users.csv")
    assert "already exists" in capsys.readouterr().err
    assert (tmp_path / "users.csv").read_text() == RAW_FILES["users.csv"]


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["list-queries"])
    assert "recommend_everyone" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        main(["query", "nonsense", "in", "out"])


def test_manually_chained_jobs_produce_recommendations(run, tmp_path):
    run("group-user-reviews @reviews.csv @users --n-reviews 2")
    run(
        "group-business-reviews @businesses.csv @reviews.csv @places --min-reviews 1 --fraction none"
    )
    run("clean-user-profiles @users @training.txt @words.txt @clean-users")
    run("clean-business-profiles @places @training.txt @words.txt @clean-places")
    run(
        "recommend-from-profiles @clean-users @clean-places @businesses.csv @users.csv @out"
    )
    assert '"u1","salsa taco salsa and more taco"' in read_output_lines(
        tmp_path / "clean-users"
    )
    assert read_output_lines(tmp_path / "out") == EXPECTED_RECOMMENDATIONS


@pytest.mark.parametrize("n_reviews", [2000, 2001])
def test_profile_includes_all_reviews_with_blank_ids(run, tmp_path, n_reviews):
    texts = [f"t{i}" for i in range(n_reviews)]
    (tmp_path / "blank.csv").write_text(
        "review_id,user_id,stars,text\n" + "".join(f",u,5,{text}\n" for text in texts)
    )
    run("group-user-reviews @blank.csv @users --at-least")
    assert sorted(
        read_output_lines(tmp_path / "users")[0].split('"')[3].split()
    ) == sorted(texts)


def test_full_pipeline_without_user_limit_keeps_unmatched_users(run, tmp_path):
    inputs = " ".join(f"@{name}" for name in RAW_FILES)
    options = "--n-reviews 1 --at-least --n-users none --min-reviews 1 --fraction none --profile-fraction 0"
    run(f"recommend-from-reviews {inputs} @stages {options} --keep-unmatched")
    expected = ["[Ada,u1,null,null]", "[Bo,u2,null,null]", "[Cy,u3,null,null]"]
    assert read_output_lines(tmp_path / "stages/recommendations") == expected


def test_quarantines_malformed_records_without_affecting_valid_records(
    run, spark, tmp_path
):
    # Intentionally malformed: u2 is split across lines and u3 is missing a field.
    malformed_lines = ['"u2","first', "u9,middle,3", 'last","2"', '"u3","Cy"']
    valid_lines = ['"u1"," \\"Ada\\", \\\\","1"', '"u1","",', ',"Nobody",']
    (tmp_path / "u.csv").write_text(
        "\n".join(
            [
                "user_id,name,review_count",
                valid_lines[0],
                *malformed_lines,
                *valid_lines[1:],
            ]
        )
    )
    (tmp_path / "b.csv").write_text(f'{BUSINESS_HEADER}\n"b1",,,,\n')
    run("load-name-directory @u.csv @b.csv @names")
    directory_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/names/{name}")
        for name in ("directory", "quarantine")
    )
    assert rows(directory_df) == [
        ("business", "b1", None, 1),
        ("user", "u1", ' "Ada", \\', 2),
    ]
    assert rows(quarantine_df) == [("user", line) for line in sorted(malformed_lines)]
    with pytest.raises(ValueError, match="lacks the header"):
        run("load-name-directory @b.csv @u.csv @swapped")


def test_review_id_column_is_optional(run, tmp_path):
    (tmp_path / "bare.csv").write_text("user_id,stars,text\nu1,5,same\nu1,5,same\n")
    run("group-user-reviews @bare.csv @users --n-reviews 1 --at-least")
    assert '"u1","same same"' in read_output_lines(tmp_path / "users")


def test_merges_are_idempotent_and_order_independent(spark, odd_folder, tmp_path):
    reviews_df, files_df = read_tables(spark, odd_folder, "reviews", "review_files")
    for predicate in (
        "day(received_at) > 1",
        "day(received_at) = 1",
        "file_id % 2 = 0",
    ):
        merged_df = merges.merge_reviews(
            reviews_df, files_df.filter(predicate), str(tmp_path)
        )
    assert_matches_sql(merged_df, odd_folder, MERGE_REVIEW_FILES_SQL)
    assert merges.open_review_table(spark, str(tmp_path)).quarantine.read().count() == 8
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    merges.merge_reviews(reviews_df, files_df, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


def test_merges_business_files_from_directory(run, spark, odd_folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1.csv").write_text(
        f"{BUSINESS_HEADER}\nb1,Renamed,Avon,0,\nb900,Opened,Bray,1,Bars\nbroken\n"
    )
    run(f"merge-business-files {odd_folder} @inbox @store")
    business_table = merges.open_business_table(spark, str(tmp_path / "store"))
    assert rows(business_table.read().filter("origin != 'kept'"), "name", "origin") == [
        ("Opened", "inserted"),
        ("Renamed", "updated"),
    ]
    assert rows(business_table.quarantine.read(), "record") == [("broken",)]


@pytest.mark.parametrize("table, step", [("_counts", "write"), ("_reviews", "apply")])
def test_term_count_refresh_recovers_from_failure_and_is_idempotent(
    spark, odd_folder, tmp_path, table, step
):
    reviews_df, files_df = read_tables(spark, odd_folder, "reviews", "review_files")
    failing_job = merges.UserTermCounts(spark, str(tmp_path))
    failing_job.start_from(reviews_df)
    setattr(getattr(failing_job, table), step, None)
    with pytest.raises(TypeError):
        failing_job.refresh(files_df)

    rerun_job = merges.UserTermCounts(spark, str(tmp_path))
    for _ in range(2):
        rerun_job.start_from(reviews_df)
        assert_matches_sql(
            rerun_job.refresh(files_df), odd_folder, REFRESH_USER_TERM_COUNTS_SQL
        )
    recount_sql = f"""SELECT user_id, word, count(*) AS n FROM (
        SELECT user_id, unnest({sql.words("text")}) AS word FROM ({MERGE_REVIEW_FILES_SQL}) WHERE {sql.IS_LIKED})
    GROUP BY ALL"""
    assert_matches_sql(rerun_job.read(), odd_folder, recount_sql)


def test_recommendation_refresh_handles_out_of_order_files_failure_and_rerun(
    spark, odd_folder, tmp_path
):
    base_dfs = read_tables(spark, odd_folder, "reviews", "businesses")
    file_dfs = read_tables(spark, odd_folder, "review_files", "business_files")
    failing_job = StoredRecommendations(str(tmp_path), *base_dfs)
    failing_job._matches.write = None
    with pytest.raises(TypeError):
        failing_job.refresh(*(df.filter("day(received_at) > 1") for df in file_dfs))
    StoredRecommendations(str(tmp_path), *base_dfs).refresh(*file_dfs)
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    rerun_job = StoredRecommendations(str(tmp_path), *base_dfs)
    rerun_job.refresh(*file_dfs)
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun
    assert_matches_sql(rerun_job.read(), odd_folder, REFRESH_RECOMMENDATIONS_SQL)


def test_query_keep_option_retains_side_outputs(run, spark, odd_folder, tmp_path):
    run(f"query validate_reviews {odd_folder} @problems --keep @kept")
    accepted_df, quarantine_df = (
        spark.read.parquet(str(path))
        for path in sorted(tmp_path.glob("kept/reviews/status=*"))
    )
    (reviews_df,) = read_tables(spark, odd_folder, "reviews")
    invalid_df = spark.read.parquet(str(tmp_path / "problems")).filter(
        "problem != 'repeated'"
    )
    assert rows(quarantine_df, "review_id") == rows(
        invalid_df.select("review_id").distinct()
    )
    assert rows(accepted_df.union(quarantine_df), *reviews_df.columns) == rows(
        reviews_df.distinct()
    )
