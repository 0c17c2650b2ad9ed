from datetime import timedelta

import pytest

from postpulse import cli
from postpulse.plans import crawl, dashboards, labels
from tests.helpers import at, collect_sorted_tuples


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert {line.split()[1] for line in lines} >= {
        *cli.get_jobs(),
        "producer",
        "layers",
    }
    assert all(len(line.split()) > 4 for line in lines)


def test_parse_parameters_infers_types_from_defaults():
    params = cli.parse_parameters(
        dashboards.filter_recent, ["now=2024-01-01T01:00:00+01:00", "lookback=90"]
    )
    assert params == {"now": at("2024-01-01"), "lookback": timedelta(seconds=90)}
    params = cli.parse_parameters(
        crawl.graph_two_hop_mentions,
        ["hops=3", "distinct_frontier=False", "output=a=b"],
    )
    assert params == {"hops": 3, "distinct_frontier": False, "output": "a=b"}


@pytest.mark.parametrize(
    ("job", "assignments", "message"),
    [
        (dashboards.filter_recent, ["when=now"], "it takes: now, lookback"),
        (dashboards.filter_recent, ["now=soon"], "no valid datetime"),
        (labels.pretrained_model_labels, [], "needs models="),
    ],
)
def test_invalid_parameters_raise_descriptive_errors(job, assignments, message):
    with pytest.raises(ValueError, match=message):
        cli.parse_parameters(job, assignments)


def test_run_passes_parameters_and_saves_result(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "run",
            "filter_author_label",
            awkward_data,
            "sentiment=POS",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    expected = collect_sorted_tuples(
        dashboards.filter_author_label(spark, awkward_data, sentiment="POS")
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "result")))
        == expected
        != []
    )
