"""Test that tasks run on executors that cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

import kerbstone

JOB_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
from kerbstone import build_session
from kerbstone.llm import queries

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2"})
with ThreadPoolExecutor() as pool:
    results = pool.map(lambda name: getattr(queries, name)(spark, sys.argv[2]), sys.argv[3:])
    assert all(result.collect() for result in results)
"""
QUERIES_WITH_PYTHON_TASKS = [
    "archived_pages",
    "benchmark_overlap",
    "license_matches",
    "near_duplicates",
    "nearest_vectors",
    "quality_scores",
    "token_digests",
    "toxicity_scores",
]


def test_task_code_is_shipped_to_executors(small_dir, tmp_path):
    package_root = str(Path(kerbstone.__file__).parents[1])
    job = subprocess.run(
        [
            sys.executable,
            "-c",
            JOB_SCRIPT,
            package_root,
            small_dir,
            *QUERIES_WITH_PYTHON_TASKS,
        ],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        capture_output=True,
        text=True,
    )
    assert job.returncode == 0, job.stderr[-3000:]
