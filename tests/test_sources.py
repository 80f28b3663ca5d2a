import os

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import make_edges
from wedgeworks.plans import jobs
from wedgeworks.sources import read_edges, read_paths, write_edges, write_paths


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


ACCEPTED = {
    "plain": ("1,2\n3,4\n", [(1, 2), (3, 4)]),
    "blank_line": ("1,2\n\n3,4\n", [(1, 2), (3, 4)]),
    "quoted": ('"1","2"\n', [(1, 2)]),
    "sign_and_zeros": ("+1,007\n", [(1, 7)]),
    "beyond_32_bits": ("3000000000,1\n", [(3000000000, 1)]),
    "negative": ("-1,5\n", [(-1, 5)]),
    "windows_line_ends": ("1,2\r\n3,4\r\n", [(1, 2), (3, 4)]),
}

REJECTED = {
    "missing_field": "1,\n",
    "extra_field": "1,2,9\n",
    "padded": "1, 2\n",
    "text": "a,b\n",
    "one_field": "1\n",
    "header": "from,to\n1,2\n",
    "tab": "1\t2\n",
    "wide_digits": "\uff11,2\n",
    "only_spaces": "1,2\n   \n",
    "only_a_tab": "1,2\n\t\n",
    "inner_mark": "1,2\n\ufeff3,4\n",
    "beyond_64_bits": "99999999999999999999,1\n",
}


@pytest.mark.parametrize("name", sorted(ACCEPTED))
def test_edge_lines_accepted(spark, scratch, name):
    text, rows = ACCEPTED[name]
    df = read_edges(spark, _write(scratch, "edges.csv", text))
    assert df.columns == ["src", "dst"]
    assert sorted(tuple(r) for r in df.collect()) == sorted(rows)


@pytest.mark.parametrize("name", sorted(REJECTED))
def test_malformed_line_fails_the_job(spark, scratch, name):
    path = _write(scratch, "edges.csv", REJECTED[name])
    with pytest.raises(Exception):
        read_edges(spark, path).collect()
    with pytest.raises(Exception):
        read_edges(spark, path).count()
    with pytest.raises(Exception):
        jobs.filtered_export_job(spark, scratch, os.path.join(scratch, "out"))
    left = [f for _, _, files in os.walk(os.path.join(scratch, "out")) for f in files]
    assert not left


def test_edge_round_trip_is_lossless(spark, scratch):
    rows = [(1, 2), (1, 2), (2, 2), (-1, 3000000000), (5, 1)]
    out = os.path.join(scratch, "out")
    write_edges(make_edges(spark, rows), out)
    assert sorted(tuple(r) for r in read_edges(spark, out).collect()) == sorted(rows)


def test_writers_refuse_an_existing_folder(spark, scratch):
    out = os.path.join(scratch, "out")
    write_edges(make_edges(spark, [(1, 2)]), out)
    with pytest.raises(AnalysisException):
        write_edges(make_edges(spark, [(3, 4)]), out)


def test_path_round_trip_and_strictness(spark, scratch):
    rows = [(1, 2, 3), (1, 2, 3), (4, 4, 5)]
    out = os.path.join(scratch, "paths")
    write_paths(spark.createDataFrame(rows, "src bigint, mid bigint, dst bigint"), out)
    assert sorted(tuple(r) for r in read_paths(spark, out).collect()) == sorted(rows)
    bad = _write(scratch, "bad.csv", "1,2\n")
    with pytest.raises(Exception):
        read_paths(spark, bad).collect()


def test_recursive_scan_reads_every_depth(spark, scratch):
    root = os.path.join(scratch, "root")
    for depth, rows in enumerate([[(1, 2)], [(2, 3), (2, 3)], [(3, 1)]], start=1):
        folder = os.path.join(root, *[f"d{i}" for i in range(depth)])
        os.makedirs(folder)
        _write(folder, "part.csv", "".join(f"{a},{b}\n" for a, b in rows))
    _write(os.path.join(root, "d0"), "dt=2026-11-01.csv", "7,8\n")
    got = sorted(tuple(r) for r in read_edges(spark, root, recursive=True).collect())
    assert got == [(1, 2), (2, 3), (2, 3), (3, 1), (7, 8)]


def test_recursive_scan_fails_without_files(spark, scratch):
    root = os.path.join(scratch, "empty", "a", "b")
    os.makedirs(root)
    with pytest.raises(FileNotFoundError):
        read_edges(spark, os.path.join(scratch, "empty"), recursive=True)


def test_restart_refuses_changed_paths(spark, scratch):
    # A hub with closed triangles, so that the paths fill several part files.
    text = "".join(f"{i},0\n0,{i + 1}\n{i + 1},{i}\n" for i in range(1, 60))
    _write(scratch, "edges.csv", text)
    for name, change in (("gone", os.remove), ("short", lambda part: os.truncate(part, 3))):
        out = os.path.join(scratch, name)
        jobs.path_stage(spark, scratch, out)
        with pytest.raises(FileNotFoundError):
            jobs.closing_stage_restart(spark, scratch, out, max_id=10)
        parts = [f for f in os.listdir(f"{out}/Temp") if f.startswith("part-") and os.path.getsize(f"{out}/Temp/{f}") > 3]
        change(f"{out}/Temp/{parts[0]}")
        with pytest.raises(FileNotFoundError):
            jobs.closing_stage_restart(spark, scratch, out)


def test_replicated_job_from_the_command_line(spark, scratch, capsys):
    _write(scratch, "edges.csv", "1,2\n")
    lookup = os.path.join(scratch, "lookup")
    os.makedirs(lookup)
    _write(lookup, "part.csv", "2,3\n3,1\n")
    assert jobs.main(["replicated", scratch, os.path.join(scratch, "out"), "--lookup", lookup]) == 0
    assert "TRIANGLE:1" in capsys.readouterr().out


def test_reduce_side_job_and_restart(spark, scratch, capsys):
    input_dir = os.path.join(scratch, "input")
    os.makedirs(input_dir)
    _write(input_dir, "edges.csv", "1,2\n1,2\n2,3\n3,1\n60000,1\n")
    out = os.path.join(scratch, "out")
    assert jobs.reduce_side_triangle_job(spark, input_dir, out).first()[0] == 6
    assert "TRIANGLE:6" in capsys.readouterr().out
    assert jobs.closing_stage_restart(spark, input_dir, out).first()[0] == 6
    with pytest.raises(FileNotFoundError):
        jobs.closing_stage_restart(spark, input_dir, os.path.join(scratch, "never_written"))
    lookup = os.path.join(scratch, "lookup", "a", "b")
    os.makedirs(lookup)
    _write(lookup, "part.csv", "1,2\n2,3\n3,1\n3,1\n")
    assert jobs.replicated_triangle_job(spark, input_dir, os.path.join(scratch, "rep"),
                                        os.path.join(scratch, "lookup")).first()[0] == 5
    exported = jobs.filtered_export_job(spark, input_dir, os.path.join(scratch, "export"))
    assert sorted(map(tuple, exported.collect())) == [(1, 2), (1, 2), (2, 3), (3, 1)]


def test_command_line_runner(spark, data_dir, scratch, capsys):
    from wedgeworks.__main__ import main

    assert main(["--list"]) == 0
    assert "triangle_count:" in capsys.readouterr().out
    out = os.path.join(scratch, "tri")
    assert main(["triangle_count", os.path.join(data_dir, "sf0.001"), out, "--max-id", "50000"]) == 0
    assert spark.read.parquet(out).columns == ["n_triangles"]
