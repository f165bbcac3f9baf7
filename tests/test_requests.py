"""Tests for prediction request validation and scoring. All request bodies, valid or invalid, are synthetic."""

import json

import numpy as np
import pytest

from cellwear import schemas
from cellwear.queries import serving, streams
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    select_columns,
    make_request_body,
    make_request_cycle,
    sample,
    make_samples_df,
    read_stored_rows,
)

NINE_CYCLES = [make_request_cycle(number) for number in range(9)]
EXPECTED_REASONS_BY_BODY = {
    make_request_body(): "",
    make_request_body(cell_id="", rack=4): "",
    make_request_body(confidence_level="0.5"): "",
    make_request_body(confidence_level=0.99): "",
    make_request_body(
        sequence=[*NINE_CYCLES, make_request_cycle(12.0, soh="1", note="extra")]
    ): "",
    make_request_body(sequence=[*NINE_CYCLES, make_request_cycle(1e20, soh=1e-30)]): "",
    f" \n{make_request_body()}\t": "",
    '{"cell_id": 1, ' + make_request_body()[1:]: "",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    make_request_body()[:-1]: "malformed",
    f"[{make_request_body()}]": "malformed",
    make_request_body() + " x": "malformed",
    make_request_body() + ",0]": "malformed",
    make_request_body() + make_request_body(): "malformed",
    make_request_body().replace('"', "'"): "malformed",
    make_request_body(confidence_level=float("nan")): "malformed",
    "{}": "cell_id,sequence",
    make_request_body(cell_id=7): "cell_id",
    make_request_body().replace("cell_id", "Cell_ID"): "cell_id",
    make_request_body(sequence=NINE_CYCLES): "sequence",
    make_request_body(sequence=json.dumps([*NINE_CYCLES, *NINE_CYCLES])): "sequence",
    make_request_body(sequence=make_request_cycle(1)): "sequence",
    make_request_body(sequence=[*NINE_CYCLES, None]): "field",
    make_request_body(sequence=[*NINE_CYCLES, [1]]): "field",
    make_request_body(
        sequence=[*NINE_CYCLES, json.dumps(make_request_cycle(1))]
    ): "field",
    make_request_body(sequence=[*NINE_CYCLES, make_request_cycle(1.5)]): "field",
    make_request_body(
        sequence=[*NINE_CYCLES, make_request_cycle(1, soh=True)]
    ): "field",
    make_request_body(
        sequence=[*NINE_CYCLES, make_request_cycle(1, soh="NaN")]
    ): "field",
    make_request_body(
        sequence=[*NINE_CYCLES, make_request_cycle(1, soh="1d")]
    ): "field",
    make_request_body().replace('"soh"', '"SOH"'): "field",
    make_request_body(
        sequence=[*NINE_CYCLES, make_request_cycle(1, soh="1.01")]
    ): "soh",
    make_request_body(confidence_level=None): "confidence",
    make_request_body(confidence_level=0.995): "confidence",
    make_request_body(confidence_level="high"): "confidence",
    make_request_body(
        cell_id=None, sequence=[3, {"soh": -1}], confidence_level=90
    ): "cell_id,sequence,field,soh,confidence",
}


@pytest.fixture(scope="module")
def tensors(small_dir):
    weight_rows = read_stored_rows(small_dir, "network_weights")
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"])
        for row in weight_rows
    }


@pytest.fixture(scope="module")
def verdicts(small_dir):
    request_rows = read_stored_rows(small_dir, "predict_requests")
    return {
        row["request_id"]: brute_force.validate_request(row["body"])
        for row in request_rows
    }


@pytest.fixture(scope="module")
def estimates(tensors, verdicts):
    valid_requests = {
        request_id: request for request_id, (_, request) in verdicts.items() if request
    }
    return [
        request
        | {
            "request_id": request_id,
            "rul_cycles": brute_force.run_forward_passes(tensors, request["cycles"])[0],
        }
        for request_id, request in valid_requests.items()
    ]


@pytest.fixture(scope="module")
def responses(spark, small_dir):
    return serving.score_requests(spark, small_dir)


def test_request_validation_matches_reference_validator(spark, small_dir, verdicts):
    expected = []
    for request_id, (reasons, request) in verdicts.items():
        fields = request | {"n_cycles": len(request["cycles"])} if request else {}
        expected.append(
            fields
            | {"request_id": request_id, "accepted": not reasons, "reasons": reasons}
        )

    columns = (
        "request_id",
        "accepted",
        "reasons",
        "cell_id",
        "n_cycles",
        "confidence_level",
    )
    assert_same_rows(
        serving.validate_requests(spark, small_dir), select_columns(expected, *columns)
    )


def test_estimates_match_full_dilated_network(spark, small_dir, estimates):
    expected = select_columns(estimates, "request_id", "cell_id", "rul_cycles")

    assert_same_rows(serving.score_sequences(spark, small_dir), expected)


def test_responses_approximate_monte_carlo_dropout_reference(spark, tiny_dir, tensors):
    bodies_by_id = {
        row["request_id"]: row["body"]
        for row in read_stored_rows(tiny_dir, "predict_requests")
    }

    response_rows = serving.score_requests(spark, tiny_dir).collect()

    assert response_rows
    for response in response_rows:
        _, request = brute_force.validate_request(bodies_by_id[response.request_id])
        predictions = brute_force.run_forward_passes(
            tensors, request["cycles"], passes=600, dropout=0.2
        )
        level = request["confidence_level"]
        std = predictions.std()
        bounds = np.quantile(predictions, [(1 - level) / 2, (1 + level) / 2])
        assert response.rul_cycles == pytest.approx(predictions.mean(), abs=std / 2)
        assert (response.lower_bound, response.upper_bound) == pytest.approx(
            bounds, abs=std * (1 + (level > 0.95))
        )
        assert response.confidence_level == level


def test_streaming_scores_match_batch_scores(spark, small_dir, responses, verdicts):
    responses_by_id = {
        row["request_id"]: row for row in responses.toArrow().to_pylist()
    }
    expected = [
        responses_by_id.get(request_id, {})
        | {"request_id": request_id, "reasons": reasons}
        for request_id, (reasons, _) in verdicts.items()
    ]

    assert_same_rows(
        streams.score_request_stream(spark, small_dir), expected, tolerance=0
    )


def test_stream_keeps_latest_estimate_per_cell(spark, small_dir, estimates):
    received_at_by_id = {
        row["request_id"]: row["received_at"]
        for row in read_stored_rows(small_dir, "predict_requests")
    }
    latest_by_cell = {}
    for row in sorted(
        estimates,
        key=lambda row: (received_at_by_id[row["request_id"]], row["request_id"]),
    ):
        count = latest_by_cell.get(row["cell_id"], {}).get("n_requests", 0)
        latest_by_cell[row["cell_id"]] = row | {
            "received_at": received_at_by_id[row["request_id"]],
            "n_requests": count + 1,
        }

    expected = select_columns(
        latest_by_cell.values(),
        "cell_id",
        "n_requests",
        "request_id",
        "received_at",
        "rul_cycles",
    )
    assert_same_rows(streams.stream_latest_estimate(spark, small_dir), expected)


def test_every_cell_in_service_is_scored_at_its_last_cycle(spark, small_dir):
    health_by_cell = (
        run_sql_definition("state_of_health", small_dir)
        .to_pandas()
        .query("status == 'ok'")
        .groupby(list(schemas.CELL_KEY))
    )
    last_cycles = health_by_cell.cycle_index.max()[health_by_cell.soh.min() >= 0.8]

    scored_rows = serving.score_cells_in_service(spark, small_dir).collect()

    assert (
        sorted(row[:3] for row in scored_rows)
        == [(*cell_key, cycle) for cell_key, cycle in last_cycles.items()]
        != []
    )
    assert all(row.lower_bound < row.upper_bound for row in scored_rows)
