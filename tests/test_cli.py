"""End-to-end CLI tests, from CSV ingestion to serving prediction requests."""

import json
from datetime import datetime

from stockpot.cli import main
from stockpot.runtime.execution import create_local_df
from stockpot.sources.tables import SCHEMAS

CAKE = "flour, sugar, butter, eggs"
SOUP = "leeks, potatoes, stock, thyme"
MODEL_ID = "demo_kmeans_tfidf_k2"


def test_end_to_end_from_csv_to_predictions(spark, tmp_path, capsys):
    def run_cli(*args) -> None:
        assert main([str(arg) for arg in args]) == 0

    def run_and_collect(command, *args) -> list:
        run_cli("--output", tmp_path / command, command, *args)
        return spark.read.parquet(str(tmp_path / command)).collect()

    lines = [f'Dish {n},"{SOUP if n % 2 else CAKE}"' for n in range(45)]
    (tmp_path / "recipes.csv").write_text("\n".join(["title,NER", *lines]))
    topic_args = ["--topic-folder", tmp_path / "topic"]
    batches_dir = tmp_path / "batches"
    models_dir = tmp_path / "models"
    run_cli("publish", tmp_path / "recipes.csv", *topic_args)
    run_cli("consume", tmp_path / "job", batches_dir, *topic_args, "--batch-size", 10)
    assert len(list(batches_dir.glob("partition_0/recipes_batch_*.json"))) == 4
    run_cli("train", batches_dir, models_dir, "--spec", "demo:kmeans:tfidf:2:2")
    run_cli("models", models_dir)
    assert f"{MODEL_ID}|    true" in capsys.readouterr().out

    predictions = run_and_collect(
        "predict", models_dir, MODEL_ID, CAKE, "2 cups Sugar, eggs", SOUP
    )
    clusters = {row.ingredients: row.cluster for row in predictions}
    assert clusters[CAKE] == clusters["2 cups Sugar, eggs"] != clusters[SOUP]

    requests_dir = tmp_path / "requests"
    request = (1, datetime(2024, 3, 1), MODEL_ID, json.dumps({"ingredients": SOUP}))
    create_local_df(spark, [request] * 2, SCHEMAS["api_requests"]).write.parquet(
        str(requests_dir)
    )
    responses = run_and_collect("answer", models_dir, requests_dir)
    assert [row.predicted_cluster for row in responses] == [clusters[SOUP]]
    assert (
        run_and_collect(
            "answer-stream", models_dir, requests_dir, tmp_path / "answerer"
        )
        == responses
    )


def test_export(spark, sample_dir, tmp_path):
    assert main(["export", f"{sample_dir}/recipes.parquet", str(tmp_path)]) == 0
    records = [
        record
        for path in tmp_path.iterdir()
        for record in json.loads(path.read_bytes())
    ]
    assert len(records) == spark.read.parquet(f"{sample_dir}/recipes.parquet").count()


def test_chain_reports_no_model_without_a_full_batch(spark, sample_dir, tmp_path):
    (tmp_path / "recipes.csv").write_text("NER\n" + "salt\n" * 99)
    csv_path, work_dir, output_dir = (
        str(tmp_path / name) for name in ("recipes.csv", "work", "answers")
    )
    assert (
        main(
            [
                "--output",
                output_dir,
                "chain",
                csv_path,
                f"{sample_dir}/api_requests.parquet",
                work_dir,
            ]
        )
        == 0
    )
    assert {row.status for row in spark.read.parquet(output_dir).collect()} == {
        "no_model"
    }


def test_missing_model_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["predict", str(tmp_path), "v9", "salt"]) == 1
    assert "There is no model recipe_cluster_model_v9" in capsys.readouterr().err


def test_runs_query_by_name(spark, sample_dir, capsys):
    assert main(["query", "row_funnel", sample_dir]) == 0
    assert "listed_files" in capsys.readouterr().out
