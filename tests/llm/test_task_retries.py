"""Writers must be idempotent: a task can fail after writing its files and then be retried."""

import pytest
from pyspark import TaskContext

from ordermill.llm.batches import map_batches
from ordermill.llm.tokens import token_files
from ordermill.llm.warc import archives
from tests.llm.test_token_files import make_encoded_df, pack_token_ids
from tests.support import create_df, rows


@pytest.fixture
def lost_tasks(monkeypatch, tmp_path_factory):
    """Fail each writer task once after it finishes. Return the directory of failure markers."""
    marker_dir = tmp_path_factory.mktemp("lost")

    def map_and_fail_once(df, func, schema):
        def run_attempt(batches):
            yield from func(batches)
            if (task := TaskContext.get()).attemptNumber() == 0:
                (marker_dir / str(task.taskAttemptId())).touch()
                raise RuntimeError("simulated loss of a task")

        return map_batches(df, run_attempt, schema)

    for module in (archives, token_files):
        monkeypatch.setattr(module, "map_batches", map_and_fail_once)
    return marker_dir


def test_write_archives_is_idempotent_on_task_retry(
    spark, folder, lost_tasks, monkeypatch
):
    captures = [(n, f"http://a.example/{n}", b"page %d" % (n % 3)) for n in range(12)]
    captures_df = create_df(spark, "page_id long, url string, payload binary", captures)
    archives.write_archives(captures_df.coalesce(2), folder)
    monkeypatch.undo()
    assert any(lost_tasks.iterdir())
    assert rows(archives.read_records(folder), "page_id", "payload") == [
        (n, payload if n < 3 else None) for n, _, payload in captures
    ]


def test_write_token_files_is_idempotent_on_task_retry(
    spark, folder, lost_tasks, monkeypatch
):
    docs = [(n, pack_token_ids([n, 1])) for n in range(3)]
    token_files.write_token_files(make_encoded_df(spark, docs), folder)
    monkeypatch.undo()
    assert any(lost_tasks.iterdir())
    assert rows(token_files.read_token_files(folder)) == [
        (n, 2 * n, ids) for n, ids in docs
    ]
