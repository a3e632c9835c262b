import pandas as pd
import pytest

from millrace.cli import build_parser


@pytest.mark.parametrize(
    ("arguments", "name", "expected"),
    [
        ("book_order_segments data --counts 2 3", "counts", [2, 3]),
        ("sentence_file_prepare data --append", "append", True),
        ("vehicle_tracks data --south 1.5", "south", 1.5),
        (
            'passenger_model_comparison data --grids {"knn":{"neighbours":[3]}}',
            "grids",
            {"knn": {"neighbours": [3]}},
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(arguments, name, expected):
    assert getattr(build_parser().parse_args(arguments.split()), name) == expected


@pytest.mark.parametrize(
    "arguments",
    ["no_such_job data", "clickstream_carry_over data --task sideways_join"],
)
def test_unknown_jobs_and_tasks_are_rejected(arguments):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(arguments.split())
    assert exc_info.value.code == 2
