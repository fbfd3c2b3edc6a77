"""End-to-end tests that each CLI command runs its job."""

import shlex

import pytest

from tests.support import assert_matches_sql, data_dir, parquet_row_counts
from tripyard.cli import main
from tripyard.plans import lake, reissues, reports, staging, streams, warehouse, zones
from tripyard.services import GREEN, YELLOW
from tripyard.sources.database import Database
from tripyard.sources.landing import restore_csv_files
from tripyard.sources.tables import load_lines, load_table


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def landing(spark, tables, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    restore_csv_files(load_lines(spark, tables, ""), landing_dir)
    return landing_dir


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command))


def test_reports_missing_required_option(run, capsys):
    with pytest.raises(SystemExit):
        run("clean-csv --lake somewhere")
    assert "--landing" in capsys.readouterr().err


def test_run_prints_or_saves_plan_result(run, spark, tables, tmp_path, capsys):
    run(f"run --plan trips_on_day --data-dir {tables}")
    assert "2019-01-15" in capsys.readouterr().out
    run(f"run --plan trips_on_day --data-dir {tables} --save-to {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), reports.TRIPS_ON_DAY_SQL, tables
    )


def test_cleans_csv_and_appends_to_warehouse(run, workspace, tables, landing):
    target_lake = workspace.lake()
    table = workspace.table("trips")
    run(f"clean-csv --landing {landing} --lake {target_lake.root} --services yellow")
    assert_matches_sql(
        target_lake.read(schema=YELLOW.csv_schema), lake.CLEAN_CSV_TO_LAKE_SQL, tables
    )
    run(
        f"append-months --lake {target_lake.root} --table {table.name} --service yellow --years 2019 --months 1"
    )
    assert table.read().count() == target_lake.read(["*2019-01"]).count()


def test_loads_raw_data_into_lake(run, workspace, tables, landing):
    target_lake = workspace.lake()
    month_args = "--years 2019 --months 2"
    run(
        f"land-csv --landing {landing} --lake {target_lake.root} --services fhv {month_args}"
    )
    run(
        f"copy-parquet --source {tables}/{{service}}_trips.parquet --lake {target_lake.root} --services green {month_args}"
    )
    location_args = f"--landing {landing} --lake {target_lake.root} --database {workspace.database()}"
    run(f"register-csv {location_args} --services yellow {month_args}")
    assert target_lake.datasets() == [
        f"{service}_tripdata_2019-02" for service in ("fhv", "green", "yellow")
    ]
    assert workspace.table("yellow_tripdata_2019_02").exists()


def test_backfill(run, spark, workspace, tables):
    run(
        f"backfill --source {tables}/{{service}}_trips.parquet --lake {workspace.lake().root} --services fhvhv"
    )
    assert (
        workspace.lake().read().count()
        == load_table(spark, tables, "fhvhv_trips").count()
    )


def test_watch_csv_streams_cleaned_rows_to_lake(run, workspace, tables, landing):
    target_lake = workspace.lake()
    run(
        f"watch-csv --landing {landing} --lake {target_lake.root} --service green --checkpoint {workspace.path('progress')}"
    )
    assert_matches_sql(
        target_lake.read(schema=GREEN.csv_schema),
        streams.STREAM_CLEAN_CSV_TO_LAKE_SQL,
        tables,
    )


@pytest.mark.parametrize(
    "command, service, sql",
    [
        ("watch-new-trips", "green", streams.STREAM_APPEND_NEW_TRIPS_SQL),
        (
            "watch-zones --zones {tables}/zone_lookup.parquet",
            "fhvhv",
            streams.STREAM_ENRICH_ZONES_SQL,
        ),
        ("watch-daily-counts", "fhv", streams.STREAM_DAILY_TRIP_COUNTS_SQL),
        (
            "watch-hourly-counts --set-aside {table}_aside",
            "fhvhv",
            streams.STREAM_HOURLY_ZONE_TRIPS_SQL,
        ),
        ("watch-revenue", "yellow", streams.STREAM_MONTHLY_ZONE_REVENUE_SQL),
    ],
    ids=["new trips", "zones", "daily counts", "hourly counts", "revenue"],
)
def test_streaming_commands_update_target_table(
    run, workspace, tables, command, service, sql
):
    table = workspace.table("result")
    location_args = f"--source {tables}/{service}_trips.parquet --table {table.name} --checkpoint {workspace.path('progress')}"
    run(
        f"{command.format(tables=tables, table=table.name)} --service {service} {location_args}"
    )
    assert_matches_sql(table.read(), sql, tables)


def test_external_tables(run, workspace, tables, landing):
    table = workspace.table("external")
    patterns = "yellow_tripdata_2019-* yellow_tripdata_2020-*"
    run(
        f"define-csv --landing {landing} --patterns {patterns} --service yellow --table {table.name}"
    )
    assert_matches_sql(table.read(), warehouse.EXTERNAL_CSV_TABLE_SQL, tables)
    run(f"define-parquet --source {tables}/fhv_*.parquet --table {table.name}")
    assert_matches_sql(table.read(), "FROM fhv_trips", tables)


def test_validation_and_staging(run, spark, tables, landing, tmp_path):
    run(
        f"check-csv --source {landing}/fhvhv_* --service fhvhv --output {tmp_path}/checked"
    )
    run(f"stage-csv --source {landing}/fhvhv_* --service fhvhv --output {tmp_path}/csv")
    run(
        f"stage --source {tables}/fhvhv_trips.parquet --service fhvhv --output {tmp_path}/staged --files 3"
    )
    assert sum(parquet_row_counts(tmp_path / "checked").values()) == sum(
        parquet_row_counts(tmp_path / "csv").values()
    )
    assert (
        len(parquet_row_counts(tmp_path / "csv")),
        len(parquet_row_counts(tmp_path / "staged")),
    ) == (12, 2 * 3)


def test_ingest(run, spark, tables):
    url = "jdbc:derby:memory:cli;create=true"
    run(
        f"ingest --source {tables}/zone_lookup.parquet --table zones --url {url} --user loader --connections 2"
    )
    assert (
        Database(spark, url).read_table("zones").count()
        == load_table(spark, tables, "zone_lookup").count()
    )


def test_enrichment_and_revenue(run, spark, workspace, tables, tmp_path):
    green_path = f"{tables}/green_trips.parquet"
    table = workspace.table("named")
    input_args = (
        f"--source {green_path} --service green --zones {tables}/zone_lookup.parquet"
    )
    run(f"enrich-to-parquet {input_args} --output {tmp_path}/named")
    run(f"enrich-to-table {input_args} --table {table.name}")
    run(
        f"service-revenue --green {green_path} --yellow {tables}/yellow_trips.parquet --output {tmp_path}/report"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/named"),
        zones.ENRICH_ZONES_TO_PARQUET_SQL,
        tables,
    )
    assert_matches_sql(table.read(), zones.ENRICH_ZONES_TO_TABLE_SQL, tables)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report"),
        staging.SERVICE_REVENUE_REPORT_SQL,
        tables,
    )


def test_reissues_replace_months_and_refresh_revenue(run, workspace, odd_dir):
    trips = workspace.table("trips")
    report = workspace.table("report")
    original_args, reissue_args = (
        f"--service green --source '{odd_dir}/green_{name}.parquet'"
        for name in ("trips", "reissues")
    )
    run(
        f"materialize {original_args} --table {trips.name} --partition-by {GREEN.pickup} --cluster-by vendorid"
    )
    run(f"merge-reissues {reissue_args} --table {trips.name}")
    for source_args in (original_args, reissue_args):
        run(f"refresh-revenue {source_args} --table {report.name}")
    assert_matches_sql(trips.read(), reissues.REPLACE_REISSUED_MONTHS_SQL, odd_dir)
    assert_matches_sql(
        report.read(), reissues.REFRESH_REVENUE_AFTER_REISSUE_SQL, odd_dir
    )


def test_training_rejects_source_without_labelled_trips(run, spark, tables, tmp_path):
    load_table(spark, tables, "yellow_trips").filter("fare_amount = 0").write.parquet(
        f"{tmp_path}/free"
    )
    with pytest.raises(SystemExit, match="no trip with a fare"):
        run(
            f"train-tips --source {tmp_path}/free --service yellow --models {tmp_path}/models"
        )


def test_tip_model_training_tuning_and_scoring(
    run, spark, workspace, tables, tmp_path, capsys
):
    yellow_args = f"--source {tables}/yellow_trips.parquet --service yellow --models {tmp_path}/models"
    run(f"train-tips {yellow_args}")
    run(f"tune-tips {yellow_args} --model tuned")
    run(
        f"predict-tips {yellow_args} --model tuned --explain 2 --output {tmp_path}/scored"
    )
    stdout = capsys.readouterr().out
    assert "r2_score" in stdout and "is_best" in stdout
    assert len(spark.read.parquet(f"{tmp_path}/scored").first().top_features) == 2

    table = workspace.table("scored")
    run(
        f"watch-tips {yellow_args} --table {table.name} --checkpoint {tmp_path}/progress"
    )
    assert table.read().count() == load_table(spark, tables, "yellow_trips").count()


def test_loads_saved_model_by_name(run, spark, tables, tmp_path, capsys):
    model_args = f"--models {tmp_path}/models"
    green_args = f"--source {tables}/green_trips.parquet --service green {model_args}"
    run(
        f"train-tips --source {tables}/yellow_trips.parquet --service yellow {model_args}"
    )
    capsys.readouterr()
    run(f"evaluate-tips {green_args}")
    run(f"describe-model {model_args}")
    run(f"check-drift {green_args} --save-to {tmp_path}/drift")

    stdout = capsys.readouterr().out
    assert "seen" in stdout and "train_stddev" in stdout
    assert (
        spark.read.parquet(f"{tmp_path}/drift").select("feature").distinct().count()
        == 7
    )


def test_csv_export_and_staging_round_trip(run, spark, tables, tmp_path):
    run(
        f"export-csv --source {tables}/fhvhv_trips.parquet --service fhvhv --output {tmp_path}/csv --no-header"
    )
    run(
        f"stage-export --source {tmp_path}/csv --service fhvhv --output {tmp_path}/staged --no-header"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/staged"), staging.STAGE_FHVHV_TRIPS_SQL, tables
    )


def test_appends_compacts_and_queries_table(run, spark, workspace, odd_dir, tmp_path):
    table = workspace.table("trips")
    original_args, reissue_args = (
        f"--service green --source '{odd_dir}/green_{name}.parquet'"
        for name in ("trips", "reissues")
    )
    run(
        f"materialize {original_args} --table {table.name} --partition-by {GREEN.pickup}"
    )
    run(f"append-files {reissue_args} --table {table.name}")
    run(f"compact --table {table.name}")
    query = (
        "SELECT count(*) AS n FROM trips_between(DATE '2019-01-01', DATE '2019-01-01')"
    )
    run(f'sql --table {table.name} --text "{query}" --save-to {tmp_path}/answer')

    assert table.file_sizes().count() == table.partition_sizes().count()
    union_sql = "(FROM green_trips UNION ALL BY NAME FROM green_reissues)"
    expected_sql = f"SELECT count(*) AS n FROM {union_sql} WHERE {GREEN.pickup}::DATE = '2019-01-01'"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/answer"), expected_sql, odd_dir)
