"""End-to-end CLI tests: jobs write tables and dashboard queries read them."""

import json
import shutil

import pytest

from tests.builders import after, list_data_files, records, plant_corrupt_files, values
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tillstream.cli import main
from tillstream.operators import dashboard, search, shares
from tillstream.operators.activity import VISIT_COLUMNS
from tillstream.operators.orders import WIDE_LINE_SCHEMA
from tillstream.plans import activity_sql, changes_sql, live_activity_sql, search_sql
from tillstream.sinks.flat_log import FlatLogSink
from tillstream.sinks.orders import wide_table
from tillstream.sinks.visits import visit_table
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, *extra_args: str) -> str:
        main([*command.split(), *extra_args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def topic(odd_dir, tmp_path):
    def create_topic_dir(name: str) -> str:
        (tmp_path / name).mkdir()
        shutil.copy(table_path(odd_dir, name), tmp_path / name)
        return str(tmp_path / name)

    return create_topic_dir


def test_app_log_to_dashboard_end_to_end(run, topic, odd_dir, tmp_path):
    path_args = f"--output {tmp_path}/visits --rejects {tmp_path}/rejects --checkpoint {tmp_path}/checkpoint"
    assert "only showing top 1000 rows" in run(
        f"active-devices --once --preview --log {topic('app_log')} {path_args}"
    )
    totals = json.loads(run(f"totals --table {tmp_path}/visits --date 2024-03-01"))
    assert_same_rows(
        (total.values() for total in totals),
        fetch_sql_rows(odd_dir, activity_sql.HEADLINE_TOTALS),
    )

    # This synthetic file is deliberately corrupt: the query must prune other date partitions.
    (tmp_path / "visits/dt=2024-02-28/broken.parquet").write_text("not Parquet")
    hourly_by_day = json.loads(
        run(f"hourly --table {tmp_path}/visits --metric dau --date 2024-03-01")
    )
    expected = fetch_sql_rows(
        odd_dir,
        f"SELECT day_label, hr, devices FROM ({activity_sql.TODAY_VS_YESTERDAY})",
    )
    assert_same_rows(
        (
            (label, *hour)
            for label, hours in hourly_by_day.items()
            for hour in hours.items()
        ),
        expected,
    )


def test_totals_from_hourly_table_prune_other_date_partitions(
    run, topic, odd_dir, tmp_path
):
    run(
        f"hourly-devices --once --log {topic('app_log')} --output {tmp_path}/live --checkpoint {tmp_path}/checkpoint"
    )
    plant_corrupt_files(tmp_path / "live/hours/dt=2024-02-28")
    totals = json.loads(run(f"totals --hourly {tmp_path}/live --date 2024-03-01"))
    assert_same_rows(
        (total.values() for total in totals),
        fetch_sql_rows(odd_dir, activity_sql.HEADLINE_TOTALS),
    )
    empty_day_totals = json.loads(
        run(f"totals --hourly {tmp_path}/live --date 2001-01-01")
    )
    assert [total["value"] for total in empty_day_totals] == [0, 0]


def test_take_over_resumes_from_saved_offsets(spark, run, topic, odd_dir, tmp_path):
    path_args = f"--output {tmp_path}/visits --rejects {tmp_path}/rejects --checkpoint {tmp_path}/checkpoint"
    offsets_path = table_path(odd_dir, "saved_offsets")
    run(
        f"active-devices --once --take-over {offsets_path} dau_app_group --log {topic('app_log')} {path_args}"
    )
    visits_df = visit_table(f"{tmp_path}/visits").read(spark).select(*VISIT_COLUMNS)
    assert_matches_sql(visits_df, odd_dir, live_activity_sql.RESUMED_ACTIVE_DEVICES)


def test_new_job_resumes_from_offsets_committed_by_previous_job(spark, run, tmp_path):
    group_args = f"--offsets {tmp_path}/store --group recorders"
    takeover_args = f"--take-over {tmp_path}/store recorders"
    for hour, (name, options) in enumerate(
        {"first": group_args, "second": group_args, "third": takeover_args}.items()
    ):
        records(spark, (after(hours=hour), name)).write.mode("append").parquet(
            f"{tmp_path}/topic"
        )
        path_args = (
            f"--output {tmp_path}/{name} --checkpoint {tmp_path}/{name}-checkpoint"
        )
        run(f"record --once --source {tmp_path}/topic {path_args} {options}")
        assert values(spark.read.parquet(f"{tmp_path}/{name}"), "payload") == [(name,)]


def test_snapshot_and_cdc_to_wide_table_end_to_end(spark, run, odd_dir, tmp_path):
    topics_dir = f"{tmp_path}/topics"
    dimension_args = f"--dimensions {tmp_path}/dimensions"
    run(
        f"bootstrap --data {odd_dir} --tables user_info base_province --topics {topics_dir} --topic changes"
    )
    shutil.copy(table_path(odd_dir, "db_changes"), f"{topics_dir}/topic=changes")
    run(
        f"route-changes --once --changes {topics_dir}/topic=changes {dimension_args} --buckets 2 --topics {topics_dir} "
        f"--rejects {tmp_path}/bad-changes --checkpoint {tmp_path}/router"
    )
    run(
        f"order-wide --once --headers {topics_dir}/topic=DWD_ORDER_INFO_I --lines {topics_dir}/topic=DWD_ORDER_DETAIL_I "
        f"{dimension_args} --waiting {tmp_path}/waiting --output {tmp_path}/wide --rejects {tmp_path}/bad-orders "
        f"--checkpoint {tmp_path}/pairing"
    )
    wide_df = wide_table(f"{tmp_path}/wide").read(spark).select(*WIDE_LINE_SCHEMA)
    assert_matches_sql(wide_df, odd_dir, changes_sql.WIDE_LINES_FROM_CHANGES)

    assert (
        json.loads(run(f"lookup {dimension_args} --table base_province --key 1"))[
            "area_code"
        ]
        == "100"
    )
    assert json.loads(run(f"lookup {dimension_args} --table user_info --key 404")) == {}
    run(f"lost-orders --waiting {tmp_path}/waiting --output {tmp_path}/lost")
    unmatched_df = spark.read.parquet(f"{tmp_path}/lost/side=line")
    assert (
        not unmatched_df.isEmpty()
        and unmatched_df.join(
            wide_df, unmatched_df["id"] == wide_df["detail_id"]
        ).isEmpty()
    )

    too_far_count = (
        unmatched_df.filter("reason = 'too_far'").select("id").distinct().count()
    )
    stored_count = wide_df.count()
    repair_command = f"repair-orders --table {tmp_path}/wide --lost {tmp_path}/lost --waiting {tmp_path}/waiting {dimension_args}"
    assert json.loads(run(repair_command))["repaired"] == too_far_count
    partition_reports = map(
        json.loads,
        run(f"maintain --kind wide-orders --table {tmp_path}/wide").splitlines(),
    )
    assert (
        sum(report["after"]["rows"] for report in partition_reports)
        == stored_count + too_far_count
    )
    run(
        f"maintain --kind wide-orders --table {tmp_path}/wide --date 2099-01-01 --retention-days 1"
    )
    assert not list_data_files(tmp_path / "wide")
    assert "bucket_of_2" in run(
        f"maintain --kind dimension --table {tmp_path}/dimensions/DIM_USER_INFO"
    )


@pytest.mark.parametrize(
    "line",
    [
        "hourly-devices --log {topic}",
        "first-arrivals --log {topic} --time-zone Asia/Shanghai",
        "online-devices --log {topic} --from-latest",
        "sessions --log {topic} --max-batch-bytes 1000000",
        "record --source {topic}",
        "enrich-headers --headers {topic} --changes {topic} --data {data}",
        "province-sales --headers {topic} --data {data}",
        "best-sellers --lines {topic}",
        "net-sales --changes {topic} --data {data}",
        "unpaid-orders --changes {topic}",
    ],
)
def test_job_starts_on_empty_topic(run, odd_dir, tmp_path, line):
    (tmp_path / "topic").mkdir()
    path_args = f"--output {tmp_path}/output --checkpoint {tmp_path}/checkpoint"
    run(f"{line.format(topic=tmp_path / 'topic', data=odd_dir)} --once {path_args}")
    assert (tmp_path / "checkpoint/metadata").exists()


def test_flatten_log_and_rebuild_day_are_idempotent(spark, run, odd_dir, tmp_path):
    log_path = table_path(odd_dir, "app_log")
    for _ in range(2):
        run(
            f"flatten-log --log {log_path} --output {tmp_path}/events --rejects {tmp_path}/rejects"
        )
        run(f"rebuild-day --log {log_path} --table {tmp_path}/visits --date 2024-03-01")
    assert_matches_sql(
        FlatLogSink(f"{tmp_path}/events", f"{tmp_path}/rejects").read(spark),
        odd_dir,
        activity_sql.FLAT_LOG,
    )
    visits_df = visit_table(f"{tmp_path}/visits").read(spark).select(*VISIT_COLUMNS)
    assert_matches_sql(
        visits_df,
        odd_dir,
        f"FROM ({activity_sql.FIRST_VISITS}) WHERE dt = '2024-03-01'",
    )


def test_archive_keeps_duplicate_deliveries(spark, run, odd_dir, tmp_path):
    for _ in range(2):
        assert "stored_rows" in run(
            f"archive --records {table_path(odd_dir, 'app_log')} --output {tmp_path}"
        )
    archived_df = spark.read.parquet(str(tmp_path)).drop("arrival_date")
    assert_matches_sql(archived_df, odd_dir, "FROM app_log UNION ALL FROM app_log")


def test_sale_detail_response_from_backfilled_table(run, odd_dir, tmp_path):
    run(f"backfill --data {odd_dir} --table {tmp_path}")
    command = (
        f"sale-detail --table {tmp_path} --date 2024-03-01 --page 2 --size 5 --keyword"
    )
    response = json.loads(run(command, "RED 手机"))
    expected = {
        label: (value, line)
        for _, label, value, line, _ in fetch_sql_rows(odd_dir, search_sql.SALE_DETAIL)
    }
    assert response["total"] == expected["hits"][0]
    assert [line["detail_id"] for line in response["detail"]] == [
        expected[str(rank)][1] for rank in range(6, 11)
    ]
    assert all(list(line) == list(WIDE_LINE_SCHEMA) for line in response["detail"])
    assert response["stat"] == [
        {
            "title": title,
            "options": [
                {"name": label, "value": expected[label][0]} for label in labels
            ],
        }
        for title, labels in {
            "用户年龄占比": ["20岁以下", "20岁到30岁", "30岁以上"],
            "用户性别占比": ["男", "女"],
        }.items()
    ]
    empty_response = json.loads(run(command, "?!"))
    assert (empty_response["total"], empty_response["detail"]) == (0, [])
    assert [
        option["value"]
        for chart in empty_response["stat"]
        for option in chart["options"]
    ] == [0] * 5


def test_plan_parameters_are_exposed_as_cli_options(spark, run, odd_dir, tmp_path):
    run(
        f"plan search.any_word_hits --data {odd_dir} --keyword infrared --fields sku_id --output {tmp_path}/hits"
    )
    expected_sql = "SELECT sku_id, 1 AS matched_terms FROM order_detail WHERE contains(sku_name, 'infrared')"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/hits"), odd_dir, expected_sql)


@pytest.mark.parametrize(
    "line",
    [
        "totals --table t --date 2024-3-1",
        "hourly --table t --date 2024-03-01 --metric new_mid",
        "sale-detail --table t --date 2024-03-01 --keyword red --page 0",
        "rebuild-day --table t --log l --date yesterday",
    ],
)
def test_cli_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_operators_reject_invalid_arguments(spark, odd_dir, tmp_path):
    visits_df = visit_table(str(tmp_path)).read(spark)
    lines_df = Snapshot(odd_dir).wide_lines(spark)
    invalid_calls = [
        lambda: dashboard.compute_headline_totals(visits_df, "01.03.2024"),
        lambda: dashboard.compare_with_previous_day(visits_df, "new_mid", "2024-03-01"),
        lambda: shares.sale_detail(lines_df, "2024-13-01", "red", 1, 5),
        lambda: shares.sale_detail(lines_df, "2024-03-01", "red", 1, 0),
    ]
    for call in invalid_calls:
        with pytest.raises(ValueError):
            call()
    assert all(
        search_fn(lines_df, " ?").isEmpty()
        for search_fn in (search.match_all, search.match_any, search.highlight)
    )
