"""Tests for writing and reading batch files on disk."""

import json

import pytest

from stockpot.errors import NoInputError
from stockpot.functions import file_names
from stockpot.jobs.transfer import export_batches
from stockpot.operators.audits import build_file_manifest
from stockpot.sources.batch_files import read_folder
from stockpot.sources.files import read_files
from stockpot.sources.records import FIELD_TO_KEY
from stockpot.sources.tables import read_table
from tests.comparing import collect_rows


def test_export_preserves_all_values(spark, awkward_dir, tmp_path):
    recipes_df = read_table(spark, awkward_dir, "recipes")
    output_dir = tmp_path / "new" / "batch files"
    export_batches(recipes_df, str(output_dir))
    export_batches(recipes_df, str(output_dir))
    texts = [path.read_text(encoding="utf-8") for path in sorted(output_dir.iterdir())]
    batches = [json.loads(text) for text in texts]
    assert {len(batch) for batch in batches[:-1]} == {100}
    assert "🌶" in "".join(texts)
    assert [list(record.items()) for batch in batches for record in batch] == [
        [(key, row[field]) for field, key in FIELD_TO_KEY.items()]
        for row in collect_rows(recipes_df.orderBy("row_id"))
    ]


def test_reads_batch_files_from_directory_or_path_list(spark, tmp_path, caplog):
    # The corrupt files are synthetic test data.
    contents = {
        "a b+%.json": b'[{"NER": "salt"}]',
        "deep/c.json": b'{"NER": "rye"}',
        "empty one.json": b"",
        "latin.json": b'[{"NER": "caf\xe9"}]',
        "z.json.tmp": b"[",
        "_copy.json": b'{"NER": "oats"}',
        "deep/b[1].json": b'{"NER": "figs"}',
    }
    (tmp_path / "deep").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    manifest_df = build_file_manifest(read_files(spark, str(tmp_path))).select(
        "file_name", "status"
    )
    assert dict(manifest_df.collect()) == dict(
        zip(
            contents,
            ["sound", "sound", "broken", "broken", "ignored", "sound", "sound"],
        )
    )
    assert read_folder(spark, str(tmp_path)).records.count() == 4
    assert (
        "2 broken batch files give no records: empty one.json, latin.json"
        in caplog.text
    )
    paths = [str(tmp_path / name) for name in ("deep/b[1].json", "_copy.json", "deep")]
    records = read_folder(spark, paths).records.collect()
    assert sorted(record.ner for record in records) == ["figs", "oats", "rye"]
    (row,) = read_folder(spark, [str(tmp_path / "deep" / "c.json")]).records.collect()
    assert (row.file_name, row.record_no, row.ner) == ("c.json", 1, "rye")
    with pytest.raises(NoInputError, match="No such file"):
        read_files(spark, str(tmp_path / "missing"))


def test_reports_all_corrupt_files(spark, tmp_path, caplog):
    # The truncated files are synthetic test data.
    file_sizes = {f"{i}.json": i for i in range(35)}
    for name, size in file_sizes.items():
        (tmp_path / name).write_text("[" * size)
    assert dict(read_folder(spark, str(tmp_path)).broken.collect()) == file_sizes
    assert "35 broken batch files" in caplog.text


def test_export_limits_files_per_directory(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(file_names, "FILES_PER_FOLDER", 2)
    recipes_df = read_table(spark, sample_dir, "recipes")
    export_batches(recipes_df, str(tmp_path))
    parent_dirs = [
        str(path.parent.relative_to(tmp_path)) for path in tmp_path.rglob("*.json")
    ]
    assert sorted(parent_dirs) == [".", ".", "block_1", "block_1", "block_2"]
    assert read_folder(spark, str(tmp_path)).records.count() == recipes_df.count()
